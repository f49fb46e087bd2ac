-- uses: rule_evaluation, alert_counts
SELECT rule_name, total_alerts, total_transactions,
  true_positives + false_negatives AS total_illicit_transactions,
  total_transactions - total_illicit_transactions AS total_normal_transactions,
  * EXCLUDE (rule_name, total_alerts, total_transactions),
  total_illicit_transactions / total_transactions AS dataset_laundering_rate,
  "precision" / nullif(dataset_laundering_rate, 0) AS precision_lift
FROM rule_evaluation LEFT JOIN alert_counts USING (rule_name)
