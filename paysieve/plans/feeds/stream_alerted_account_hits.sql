-- uses: stream_feed_landing, unified_alerts
SELECT message_id, transaction_date, transaction_datetime, sender_account, receiver_account, amount, p.payment_currency,
  count(*) AS prior_alerts, max(period_start) AS last_alert_week
FROM stream_feed_landing p JOIN unified_alerts ON alerted_account = sender_account AND period_end < transaction_date
WHERE amount > 0 GROUP BY ALL
