-- uses: stream_feed_landing
SELECT posted_at::DATE AS posting_date, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
  count(*) - count(COLUMNS('^(transaction_date|transaction_time|transaction_datetime|amount|is_laundering)$'))
    AS "null_\1",
  count(*) FILTER (posted_at - INTERVAL 72 HOURS > transaction_datetime) AS late_messages,
  count(*) FILTER (posted_at < transaction_datetime) AS early_messages
FROM stream_feed_landing JOIN (SELECT message_id, count(*) AS copies FROM payment_feed GROUP BY ALL) USING (message_id)
GROUP BY posting_date
