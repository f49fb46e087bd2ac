-- uses: staged_transactions
SELECT count(*) AS total_transactions,
  count(*) - count(COLUMNS('^(transaction_date|transaction_time|transaction_datetime|amount|is_laundering)$'))
    AS "null_\1"
FROM staged_transactions
