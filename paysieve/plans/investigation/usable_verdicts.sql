-- The verdicts that decide something, with their text trimmed.
SELECT * REPLACE (lower(verdict) AS verdict)
FROM (
  SELECT verdict_id, period_start, decided_at,
    regexp_replace(COLUMNS('^(rule_name|.*_account|payment_currency|verdict|investigator)$'),
      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
  FROM alert_verdicts
)
WHERE lower(verdict) IN ('cleared', 'escalated', 'reopened')
