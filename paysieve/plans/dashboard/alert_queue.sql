-- uses: unified_alerts
SELECT rank() OVER (ORDER BY total_amount DESC) AS queue_position, rule_name, alerted_account, related_account,
  period_start, period_end, payment_currency, alert_reason, transaction_count, total_amount, average_amount,
  max_individual_amount
FROM unified_alerts
