-- uses: staged_transactions, structuring_alerts, smurfing_alerts
SELECT *, greatest(structuring_alerted, smurfing_alerted) AS is_alerted
FROM (
  SELECT p.*,
    (SELECT count(*) FROM structuring_alerts a
     WHERE a.alerted_account = p.receiver_account AND a.payment_currency = p.payment_currency
       AND p.transaction_date BETWEEN a.period_start AND a.period_end) AS structuring_alerted,
    (SELECT count(*) FROM smurfing_alerts a
     WHERE a.alerted_account = p.receiver_account AND a.payment_currency = p.payment_currency
       AND p.transaction_date BETWEEN a.period_start AND a.period_end
       AND a.related_account = p.sender_account) AS smurfing_alerted
  FROM staged_transactions p
)
