-- uses: staged_transactions
SELECT (row_number() OVER (ORDER BY count(*) DESC, transaction_pattern))::INT AS pattern_rank, transaction_pattern,
  count(*) AS transaction_count
FROM staged_transactions WHERE transaction_pattern IS NOT NULL GROUP BY transaction_pattern QUALIFY pattern_rank <= 20
