-- The distinct payments between two different accounts.
-- uses: positive_amounts
SELECT DISTINCT sender_account, receiver_account, transaction_datetime, payment_currency, amount FROM positive_amounts
WHERE sender_account <> receiver_account AND transaction_datetime IS NOT NULL AND payment_currency IS NOT NULL
