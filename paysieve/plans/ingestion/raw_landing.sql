SELECT * EXCLUDE (message_id, posted_at) FROM payment_feed QUALIFY row_number() OVER (PARTITION BY message_id) = 1
