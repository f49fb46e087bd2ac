-- uses: unified_alerts
WITH RECURSIVE arrivals AS (
  SELECT alerted_account AS account, last_transaction_datetime AS reached_at, NULL::TEXT AS reached_from
  FROM unified_alerts WHERE alerted_account IS NOT NULL AND last_transaction_datetime IS NOT NULL
  UNION
  SELECT receiver_account, transaction_datetime, sender_account
  FROM arrivals JOIN staged_transactions ON sender_account = account AND transaction_datetime > reached_at
  WHERE amount >= 1000 AND sender_account <> receiver_account
)
SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY account ORDER BY reached_at,
  reached_from NULLS FIRST) = 1
