-- Each message of the feed once.
SELECT DISTINCT * FROM payment_feed
