-- uses: covered_payments
SELECT rule_name, alerted_account, related_account, period_start, payment_currency,
  count(*) OVER so_far AS sequence_no, transaction_datetime, sender_account, amount,
  sum(if(amount > 0, amount, 0)) OVER so_far AS running_total
FROM covered_payments
WINDOW so_far AS (
  PARTITION BY rule_name, alerted_account, related_account, period_start, payment_currency
  ORDER BY transaction_datetime NULLS LAST, amount NULLS LAST, sender_account NULLS LAST ROWS UNBOUNDED PRECEDING
)
