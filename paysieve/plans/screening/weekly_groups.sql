-- The groups of both standard rules with all their measures.
-- uses: rule_input_table
SELECT rule_name, receiver_account AS alerted_account,
  CASE WHEN rule_name = 'SMURFING' THEN sender_account END AS related_account,
  period_start, payment_currency,
  count(*) AS transaction_count,
  count(DISTINCT CASE WHEN rule_name = 'SMURFING' THEN transaction_date::TEXT ELSE sender_account END) AS spread,
  date_diff('hour', min(transaction_datetime), max(transaction_datetime)) AS span,
  sum(amount) AS total_amount,
  ((2 * (sum(amount) * 1000000000)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(38, 0) * 0.000000001
    AS average_amount,
  min(amount) AS min_individual_amount, max(amount) AS max_individual_amount,
  min(transaction_datetime) AS first_transaction_datetime, max(transaction_datetime) AS last_transaction_datetime
FROM (SELECT *, unnest(['STRUCTURING', 'SMURFING']) AS rule_name FROM rule_input_table)
GROUP BY ALL
