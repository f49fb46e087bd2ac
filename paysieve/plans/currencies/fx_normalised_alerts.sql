-- uses: fx_normalised_payments, unified_alerts
WITH found AS (
  SELECT rule_name, receiver_account AS alerted_account,
    if(rule_name = 'SMURFING', sender_account, NULL) AS related_account,
    date_trunc('week', transaction_date)::DATE AS period_start, count(*) AS transaction_count,
    count(DISTINCT payment_currency) AS currency_count, sum(base_amount) AS total_base_amount,
    max(base_amount) AS max_base_amount
  FROM (SELECT *, unnest(['STRUCTURING', 'SMURFING']) AS rule_name FROM fx_normalised_payments WHERE base_amount > 0)
  GROUP BY 1, 2, 3, 4
  HAVING if(rule_name = 'STRUCTURING',
    count(DISTINCT sender_account) >= 3 AND total_base_amount >= 10000 AND max_base_amount <= 10000,
    count(*) <= 8 AND count(DISTINCT transaction_date) >= 3 AND max_base_amount <= 5000
      AND total_base_amount BETWEEN 6000 AND least(25000, 4000 * count(*))
      AND date_diff('hour', min(transaction_datetime), max(transaction_datetime)) >= 48)
)
SELECT *, EXISTS (
    SELECT 1 FROM unified_alerts a
    WHERE a.rule_name = f.rule_name AND a.alerted_account IS NOT DISTINCT FROM f.alerted_account
      AND a.related_account IS NOT DISTINCT FROM f.related_account AND a.period_start = f.period_start
  ) AS found_unconverted
FROM found f
