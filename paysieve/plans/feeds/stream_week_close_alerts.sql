-- uses: unified_alerts over in_time_messages
SELECT * FROM unified_alerts_over_in_time_messages WHERE period_end + 4 <= (SELECT max(posted_at) FROM payment_feed)
