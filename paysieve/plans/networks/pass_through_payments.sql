-- uses: transfers
SELECT o.sender_account AS account, o.payment_currency,
  i.sender_account AS from_account, i.transaction_datetime AS in_datetime, i.amount AS in_amount,
  o.receiver_account AS to_account, o.transaction_datetime AS out_datetime, o.amount AS out_amount
FROM transfers o JOIN transfers i ON i.receiver_account = o.sender_account AND i.payment_currency = o.payment_currency
  AND i.transaction_datetime < o.transaction_datetime
  AND i.transaction_datetime >= o.transaction_datetime - INTERVAL 48 HOURS
QUALIFY row_number() OVER (PARTITION BY o ORDER BY i.transaction_datetime DESC, i.amount DESC, i.sender_account) = 1
  AND o.amount BETWEEN 0.9 * i.amount AND i.amount
