-- uses: dataset_profile
SELECT distinct_sender_receiver_pairs FROM dataset_profile
