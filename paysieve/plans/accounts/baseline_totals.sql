-- Each weekly inflow with each of the eight weekly totals before it.
-- uses: receiver_weekly_activity
SELECT w.receiver_account, w.period_start, w.payment_currency, w.total_amount, coalesce(e.total_amount, 0) AS earlier
FROM (SELECT *, period_start - 7 * unnest(range(1, 9))::INT AS earlier_start FROM receiver_weekly_activity) w
LEFT JOIN receiver_weekly_activity e ON e.receiver_account = w.receiver_account
  AND e.payment_currency = w.payment_currency AND e.period_start = w.earlier_start
WHERE w.receiver_account IS NOT NULL AND w.period_start IS NOT NULL AND w.payment_currency IS NOT NULL
