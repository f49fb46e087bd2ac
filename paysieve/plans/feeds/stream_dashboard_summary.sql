-- uses: dashboard_summary over feed_messages
SELECT * FROM dashboard_summary_over_feed_messages
