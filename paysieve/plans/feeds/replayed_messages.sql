-- Each replayed message once.
SELECT DISTINCT * FROM feed_replay
