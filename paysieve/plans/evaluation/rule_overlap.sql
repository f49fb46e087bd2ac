-- uses: transaction_flags
SELECT structuring_alerted, smurfing_alerted, count(*) AS transaction_count,
  count(*) FILTER (is_laundering = 1) AS illicit_transactions
FROM transaction_flags GROUP BY ALL
