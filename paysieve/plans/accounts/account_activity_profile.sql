-- uses: account_sides
WITH main AS (
  SELECT account, payment_currency AS main_currency FROM account_sides WHERE payment_currency IS NOT NULL
  GROUP BY account, payment_currency
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, payment_currency) = 1
)
SELECT account, count(*) FILTER (is_sent) AS sent_count, count(*) FILTER (NOT is_sent) AS received_count,
  count(DISTINCT other) FILTER (is_sent) AS distinct_receivers,
  count(DISTINCT other) FILTER (NOT is_sent) AS distinct_senders,
  count(DISTINCT transaction_date) AS active_days, min(transaction_date) AS first_date,
  max(transaction_date) AS last_date,
  main_currency,
  sum(if(is_sent AND payment_currency = main_currency, amount, 0)) AS sent_amount,
  sum(if(NOT is_sent AND payment_currency = main_currency, amount, 0)) AS received_amount
FROM account_sides LEFT JOIN main USING (account) GROUP BY account, main_currency
