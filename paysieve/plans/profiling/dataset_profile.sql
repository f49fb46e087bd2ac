-- uses: staged_transactions
SELECT count(*) AS total_transactions,
  count(*) FILTER (is_laundering = 1) AS laundering_transactions,
  (200000000 * laundering_transactions + count(*)) // nullif(2 * count(*), 0) / 1000000 AS laundering_percentage,
  min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
  last_transaction_date - first_transaction_date + 1 AS dataset_period_days,
  count(DISTINCT COLUMNS('(.+)_account')) AS "distinct_\1_accounts",
  (SELECT count(DISTINCT [account])
    FROM (SELECT unnest([sender_account, receiver_account]) AS account FROM staged_transactions))
    AS total_distinct_accounts,
  count(DISTINCT [sender_account, receiver_account]) AS distinct_sender_receiver_pairs,
  count(DISTINCT COLUMNS('(.+)_currency')) AS "distinct_\1_currencies",
  count(DISTINCT COLUMNS('(.+)_bank_location')) AS "distinct_\1_locations",
  count(DISTINCT COLUMNS('(payment_type|transaction_pattern)')) AS "distinct_\1s"
FROM staged_transactions
