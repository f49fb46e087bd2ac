-- uses: staged_transactions over feed_messages, staged_transactions over replayed_messages, staged_transactions
SELECT source_table, message_id, posted_at, transaction_date, transaction_time, sender_account, receiver_account,
  amount, payment_currency, count(*) OVER equal - count(source_table) OVER equal AS history_copies,
  count(source_table) OVER equal AS message_copies
FROM (
  SELECT *, 'payment_feed' AS source_table FROM staged_transactions_over_feed_messages
  UNION ALL BY NAME SELECT *, 'feed_replay' AS source_table FROM staged_transactions_over_replayed_messages
  UNION ALL BY NAME FROM staged_transactions
)
WINDOW equal AS (PARTITION BY transaction_date, transaction_time, transaction_datetime, sender_account,
  receiver_account, amount, payment_currency, received_currency, sender_bank_location, receiver_bank_location,
  payment_type)
QUALIFY source_table IS NOT NULL AND history_copies > 0
