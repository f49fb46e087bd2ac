-- uses: verdicts
SELECT rule_name, transaction_pattern, count(*) AS illicit_transactions,
  count(*) FILTER (flag = 1) AS alerted_transactions, avg(flag) AS recall
FROM verdicts WHERE is_laundering = 1 GROUP BY ALL
