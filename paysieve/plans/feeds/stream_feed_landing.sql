-- uses: staged_transactions over feed_messages
SELECT * FROM staged_transactions_over_feed_messages
