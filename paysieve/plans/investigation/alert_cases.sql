-- uses: unified_alerts
WITH runs AS (
  SELECT *, period_start - 7 * (dense_rank() OVER (PARTITION BY alerted_account ORDER BY period_start))::INT AS run
  FROM unified_alerts WHERE alerted_account IS NOT NULL AND period_start IS NOT NULL
)
SELECT alerted_account, min(period_start) AS case_start, max(period_end) AS case_end,
  count(DISTINCT period_start) AS case_weeks, row_number() OVER (PARTITION BY alerted_account ORDER BY run) AS case_no,
  count(*) FILTER (rule_name = 'STRUCTURING') AS structuring_count,
  count(*) FILTER (rule_name = 'SMURFING') AS smurfing_count,
  count(DISTINCT related_account) AS related_accounts, list_sort(list_distinct(list(payment_currency))) AS currencies
FROM runs GROUP BY alerted_account, run
