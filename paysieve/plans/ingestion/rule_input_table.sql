-- uses: week_bucket
SELECT transaction_date, transaction_datetime, sender_account, receiver_account, amount, payment_currency,
  period_start, period_end
FROM week_bucket WHERE amount > 0
