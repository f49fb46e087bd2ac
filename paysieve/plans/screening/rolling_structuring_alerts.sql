-- uses: positive_amounts, structuring_alerts
WITH windows AS (
  SELECT e.receiver_account AS alerted_account, e.payment_currency,
    e.transaction_date - 6 AS window_start, e.transaction_date AS window_end,
    count(*) AS transaction_count, count(DISTINCT p.sender_account) AS distinct_senders,
    sum(p.amount) AS total_amount, max(p.amount) AS max_individual_amount
  FROM (SELECT DISTINCT receiver_account, payment_currency, transaction_date FROM positive_amounts) e
  JOIN positive_amounts p ON p.receiver_account = e.receiver_account AND p.payment_currency = e.payment_currency
    AND p.transaction_date BETWEEN e.transaction_date - 6 AND e.transaction_date
  GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM structuring_alerts a
    WHERE a.alerted_account = w.alerted_account AND a.payment_currency = w.payment_currency
      AND a.period_start <= w.window_end AND a.period_end >= w.window_start
  ) AS seen_by_weekly_rule
FROM windows w WHERE w.distinct_senders >= 3 AND w.total_amount >= 10000 AND w.max_individual_amount <= 10000
