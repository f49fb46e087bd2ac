-- uses: strict_timestamps
SELECT count(*) AS total_rows, count(*) - count(transaction_timestamp) AS failed_timestamps FROM strict_timestamps
