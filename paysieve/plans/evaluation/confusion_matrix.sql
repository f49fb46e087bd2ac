-- uses: verdicts
SELECT rule_name,
  count(*) AS total_transactions, count(*) FILTER (flag = 1) AS alerted_transactions,
  count(*) FILTER (cell = 'TP') AS true_positives, count(*) FILTER (cell = 'FP') AS false_positives,
  count(*) FILTER (cell = 'FN') AS false_negatives, count(*) FILTER (cell = 'TN') AS true_negatives
FROM verdicts GROUP BY rule_name
