-- With half the divisor added before an integer division, the exact fraction is rounded half up.
-- uses: confusion_matrix
SELECT * EXCLUDE (judged, illicit),
  (2000000 * true_positives + judged) // nullif(2 * judged, 0) / 10000 AS precision_pct,
  (2000000 * true_positives + illicit) // nullif(2 * illicit, 0) / 10000 AS recall_pct,
  (4000000 * true_positives + judged + illicit) // nullif(2 * (judged + illicit), 0) / 10000 AS f1_score_pct,
  (2000000 * alerted_transactions + total_transactions) // (2 * total_transactions) / 10000 AS alert_rate_pct
FROM (SELECT *, true_positives + false_positives AS judged, true_positives + false_negatives AS illicit
  FROM confusion_matrix)
