-- uses: dataset_profile
SELECT * EXCLUDE (laundering_percentage, dataset_period_days, total_distinct_accounts, distinct_sender_receiver_pairs)
FROM dataset_profile
