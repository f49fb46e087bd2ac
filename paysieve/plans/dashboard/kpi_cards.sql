-- uses: summary_totals
SELECT any_value(COLUMNS(*))
FROM (
  SELECT total_transactions, total_illicit_transactions, total_alerts, alerted_transactions, alert_rate, precision_lift,
    "precision", recall, f1_score
  FROM summary_totals
)
