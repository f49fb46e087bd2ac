-- uses: covered_payments
WITH depths AS (
  SELECT range::INT AS depth_pct, ((SELECT count(*) FROM alert_queue) * range + 99) // 100 AS last_position
  FROM range(1, 101)
)
SELECT depth_pct,
  (SELECT count(*) FROM alert_queue q WHERE q.queue_position <= last_position) AS reviewed_alerts,
  count(DISTINCT (rule_name, alerted_account, related_account, period_start, payment_currency))
    FILTER (is_laundering = 1) AS productive_alerts,
  count(DISTINCT payment_no) AS alerted_transactions,
  count(DISTINCT payment_no) FILTER (is_laundering = 1) AS true_positives,
  true_positives / nullif(count(DISTINCT payment_no) FILTER (is_laundering IN (0, 1)), 0) AS "precision",
  true_positives / (SELECT nullif(count(*), 0) FROM staged_transactions WHERE is_laundering = 1) AS recall
FROM depths LEFT JOIN covered_payments ON queue_position <= last_position
GROUP BY depth_pct, last_position
