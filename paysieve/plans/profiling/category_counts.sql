-- uses: label_counts, payment_type_counts
SELECT 'is_laundering' AS column_name, is_laundering::TEXT AS category, transaction_count FROM label_counts
UNION ALL SELECT 'payment_type', * FROM payment_type_counts
