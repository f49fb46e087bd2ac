-- uses: transaction_flags
SELECT flow_level, payment_currency,
  if(flow_level <> 'currency', p.sender_bank_location, NULL) AS sender_bank_location,
  if(flow_level = 'corridor', p.receiver_bank_location, NULL) AS receiver_bank_location,
  count(*) AS transaction_count, sum(amount) AS total_amount,
  count(*) FILTER (is_alerted = 1) AS alerted_transactions, sum(if(is_alerted = 1, amount, 0)) AS alerted_amount
FROM (SELECT *, unnest(['corridor', 'origin', 'currency']) AS flow_level FROM transaction_flags WHERE amount > 0) p
GROUP BY 1, 2, 3, 4
