SELECT account_role, length(account)::INT AS account_length, count(*) AS transaction_count
FROM (
  SELECT unnest(['sender', 'receiver']) AS account_role, unnest([sender_account_raw, receiver_account_raw]) AS account
  FROM raw_transactions
)
WHERE account IS NOT NULL GROUP BY ALL
