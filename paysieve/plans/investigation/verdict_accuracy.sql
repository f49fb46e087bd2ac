-- uses: covered_payments, usable_verdicts
WITH standing AS (
  FROM usable_verdicts
  QUALIFY row_number() OVER (PARTITION BY rule_name, alerted_account, related_account, period_start, payment_currency
    ORDER BY decided_at DESC, verdict_id DESC) = 1
),
labelled AS (
  SELECT rule_name, alerted_account, related_account, period_start, payment_currency,
    count(*) FILTER (is_laundering = 1) > 0 AS is_illicit
  FROM covered_payments GROUP BY ALL
)
SELECT v.investigator, a.rule_name,
  count(*) FILTER (verdict = 'cleared') AS cleared_alerts,
  count(*) FILTER (verdict = 'escalated') AS escalated_alerts,
  count(*) FILTER (verdict = 'cleared' AND is_illicit) AS cleared_illicit,
  count(*) FILTER (verdict = 'escalated' AND is_illicit) AS escalated_illicit,
  avg(is_illicit::INT) FILTER (verdict = 'escalated') AS escalation_precision,
  avg((verdict = 'escalated')::INT) FILTER (is_illicit) AS escalation_recall
FROM labelled a JOIN standing v
  ON a.rule_name = v.rule_name AND a.alerted_account = v.alerted_account AND a.period_start = v.period_start
  AND a.related_account IS NOT DISTINCT FROM v.related_account AND a.payment_currency = v.payment_currency
WHERE verdict != 'reopened'
GROUP BY ALL
