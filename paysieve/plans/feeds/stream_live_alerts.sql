-- uses: unified_alerts over feed_messages
SELECT * FROM unified_alerts_over_feed_messages
