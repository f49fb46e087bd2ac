-- Each queued alert with each payment that it covers.
-- uses: alert_queue
SELECT a.queue_position, a.rule_name, a.alerted_account, a.related_account, a.period_start, a.payment_currency,
  p.payment_no, p.transaction_datetime, p.sender_account, p.amount, p.is_laundering
FROM alert_queue a
JOIN (SELECT *, row_number() OVER () AS payment_no FROM staged_transactions) p
  ON p.receiver_account = a.alerted_account AND p.payment_currency = a.payment_currency
  AND p.transaction_date BETWEEN a.period_start AND a.period_end
WHERE a.rule_name = 'STRUCTURING' OR p.sender_account = a.related_account
