-- uses: dataset_profile
SELECT total_distinct_accounts FROM dataset_profile
