-- uses: transaction_flags
SELECT * EXCLUDE (smurfing_alerted, is_alerted) FROM transaction_flags
