-- uses: staged_transactions
WITH described(column_position, column_name, data_type) AS (VALUES
  (1, 'transaction_date', 'date'), (2, 'transaction_time', 'string'), (3, 'transaction_datetime', 'timestamp_ntz'),
  (4, 'sender_account', 'string'), (5, 'receiver_account', 'string'), (6, 'amount', 'decimal(38,9)'),
  (7, 'payment_currency', 'string'), (8, 'received_currency', 'string'), (9, 'sender_bank_location', 'string'),
  (10, 'receiver_bank_location', 'string'), (11, 'payment_type', 'string'), (12, 'is_laundering', 'bigint'),
  (13, 'transaction_pattern', 'string')
), counted AS (
  UNPIVOT (SELECT [count(COLUMNS(*)), count(*) - count(COLUMNS(*)), count(DISTINCT [COLUMNS(*)])]
    FROM staged_transactions)
  ON COLUMNS(*) INTO NAME column_name VALUE counts
)
SELECT described.*, counts[1] AS non_null_count, counts[2] AS null_count, counts[3] AS distinct_values
FROM described JOIN counted USING (column_name)
