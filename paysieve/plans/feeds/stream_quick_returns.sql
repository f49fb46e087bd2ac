-- uses: timely_payments
SELECT f.message_id AS first_message_id, r.message_id AS return_message_id, f.sender_account, f.receiver_account,
  f.payment_currency, f.transaction_datetime AS first_datetime, r.transaction_datetime AS return_datetime,
  f.amount AS first_amount, r.amount AS return_amount
FROM timely_payments f JOIN timely_payments r ON r.sender_account = f.receiver_account
  AND r.receiver_account = f.sender_account AND r.payment_currency = f.payment_currency
WHERE f.sender_account <> f.receiver_account AND r.amount BETWEEN 0.9 * f.amount AND f.amount
  AND r.transaction_datetime > f.transaction_datetime
    AND r.transaction_datetime <= f.transaction_datetime + INTERVAL 48 HOURS
