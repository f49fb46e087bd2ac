-- The positive payments that were posted within three days of when they were made.
-- uses: stream_feed_landing
SELECT * FROM stream_feed_landing
WHERE amount > 0 AND sender_account IS NOT NULL AND receiver_account IS NOT NULL AND payment_currency IS NOT NULL
  AND abs(epoch_us(posted_at) - epoch_us(transaction_datetime)) <= 72 * 3600000000
