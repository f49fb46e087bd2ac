-- uses: unified_alerts, usable_verdicts
WITH standing AS (
  FROM usable_verdicts
  QUALIFY row_number() OVER (PARTITION BY rule_name, alerted_account, related_account, period_start, payment_currency
    ORDER BY decided_at DESC, verdict_id DESC) = 1
),
compared AS (
  SELECT a.*, v.verdict_id AS record, v.verdict, a.period_start IS NOT DISTINCT FROM v.period_start AS own
  FROM unified_alerts a LEFT JOIN standing v
    ON a.rule_name = v.rule_name AND a.alerted_account IS NOT DISTINCT FROM v.alerted_account
    AND a.related_account IS NOT DISTINCT FROM v.related_account
    AND a.payment_currency IS NOT DISTINCT FROM v.payment_currency
),
decided AS (
  SELECT rule_name, alerted_account, related_account, period_start, payment_currency, total_amount,
    max(record) FILTER (own) AS verdict_id,
    coalesce(max(verdict) FILTER (own AND verdict != 'reopened'), 'open') AS disposition,
    count(*) FILTER (NOT own AND verdict = 'cleared') AS cleared_alike,
    count(*) FILTER (NOT own AND verdict = 'escalated') AS escalated_alike
  FROM compared GROUP BY ALL
)
SELECT *, CASE WHEN disposition = 'open'
  THEN rank() OVER (PARTITION BY disposition ORDER BY priority DESC, total_amount DESC) END AS queue_position
FROM (SELECT *, (escalated_alike + 1) / (cleared_alike + escalated_alike + 2) AS priority FROM decided)
