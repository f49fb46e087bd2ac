-- The landed history followed by each message of the feed.
-- uses: raw_landing
SELECT * FROM raw_transactions UNION ALL SELECT * FROM raw_landing
