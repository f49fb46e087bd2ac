-- uses: evaluation_report, alert_counts
SELECT rule_name, total_alerts, total_transactions, illicit AS total_illicit_transactions,
  * EXCLUDE (rule_name, total_alerts, total_transactions, true_negatives, judged, illicit),
  (2000000 * illicit + total_transactions) // (2 * total_transactions) / 10000 AS dataset_laundering_rate_pct,
  (200::HUGEINT * true_positives * total_transactions + judged * illicit) // nullif(2 * judged * illicit, 0) / 100
    AS precision_lift
FROM (SELECT *, true_positives + false_positives AS judged, true_positives + false_negatives AS illicit
  FROM evaluation_report)
LEFT JOIN alert_counts USING (rule_name)
