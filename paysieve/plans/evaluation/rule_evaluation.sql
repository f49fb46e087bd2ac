-- uses: confusion_matrix
SELECT *,
  true_positives / nullif(true_positives + false_positives, 0) AS "precision",
  true_positives / nullif(true_positives + false_negatives, 0) AS recall,
  true_positives / nullif(true_positives + (false_positives + false_negatives) / 2, 0) AS f1_score,
  alerted_transactions / nullif(total_transactions, 0) AS alert_rate
FROM confusion_matrix
