-- uses: timely_payments
WITH gaps AS (
  SELECT *, transaction_datetime - lag(transaction_datetime) OVER timeline AS gap FROM timely_payments
  WINDOW timeline AS (PARTITION BY sender_account, receiver_account, payment_currency ORDER BY transaction_datetime)
), runs AS (
  SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (
    PARTITION BY sender_account, receiver_account, payment_currency ORDER BY transaction_datetime
  ) AS run
  FROM gaps
)
SELECT sender_account, receiver_account, payment_currency, min(transaction_datetime) AS burst_start,
  max(transaction_datetime) AS burst_end, count(*) AS transaction_count, sum(amount) AS total_amount
FROM runs GROUP BY 1, 2, 3, run HAVING transaction_count >= 5
