-- uses: unified_alerts, usable_verdicts
WITH entered AS MATERIALIZED (
  SELECT *, period_start + 7 AS entry, row_number() OVER () AS alert_no FROM unified_alerts WHERE period_start IS NOT NULL
),
judged AS (
  SELECT a.alert_no, a.rule_name, a.entry, v.verdict, v.decided_at, v.verdict_id
  FROM entered a JOIN usable_verdicts v
    ON a.rule_name = v.rule_name AND a.period_start = v.period_start
    AND a.alerted_account IS NOT DISTINCT FROM v.alerted_account
    AND a.related_account IS NOT DISTINCT FROM v.related_account
    AND a.payment_currency IS NOT DISTINCT FROM v.payment_currency
),
busy_weeks AS (
  SELECT rule_name, entry AS week_start FROM entered
  UNION SELECT rule_name, date_trunc('week', decided_at)::DATE FROM judged WHERE decided_at >= entry
),
states AS (
  SELECT w.rule_name, w.week_start, a.alert_no, w.week_start + 7 - a.entry AS days_waited,
    coalesce(first(j.verdict ORDER BY j.decided_at DESC, j.verdict_id DESC), 'reopened') AS state
  FROM busy_weeks w JOIN entered a ON a.rule_name = w.rule_name AND a.entry <= w.week_start
  LEFT JOIN judged j ON j.alert_no = a.alert_no AND j.decided_at < w.week_start + 7
  GROUP BY ALL
)
SELECT rule_name, week_start, count(*) FILTER (days_waited = 7) AS new_alerts,
  count(*) FILTER (state = 'reopened') AS open_alerts,
  count(*) FILTER (state = 'cleared') AS cleared_alerts,
  count(*) FILTER (state = 'escalated') AS escalated_alerts,
  count(*) FILTER (state = 'reopened' AND days_waited > 28) AS overdue_alerts,
  max(days_waited) FILTER (state = 'reopened') AS oldest_open_days
FROM states GROUP BY ALL
