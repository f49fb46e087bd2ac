-- uses: account_sides
WITH returns AS (
  SELECT account, transaction_date AS reactivation_date,
    lag(transaction_date) OVER (PARTITION BY account ORDER BY transaction_date) AS previous_date,
    reactivation_date - previous_date AS gap_days
  FROM account_sides WHERE transaction_date IS NOT NULL QUALIFY gap_days >= 90
)
SELECT returns.*, count(*) FILTER (is_sent) AS sent_count_7_days, count(*) FILTER (NOT is_sent) AS received_count_7_days
FROM returns JOIN account_sides USING (account) WHERE transaction_date - reactivation_date BETWEEN 0 AND 6 GROUP BY ALL
