-- The messages that were posted before their week closed.
-- uses: feed_messages, week_bucket over feed_messages
SELECT * FROM feed_messages
WHERE message_id IN (SELECT message_id FROM week_bucket_over_feed_messages WHERE posted_at < period_end + 4)
