-- uses: rule_input_table
WITH known AS (
  SELECT *, count(*) OVER (PARTITION BY payment_currency ORDER BY amount) AS at_or_below,
    count(*) OVER (PARTITION BY payment_currency) AS payments
  FROM rule_input_table WHERE payment_currency IS NOT NULL AND period_start IS NOT NULL
), deciles AS (
  SELECT payment_currency, k, min(amount) AS cut
  FROM (SELECT *, unnest(range(1, 10)) AS k FROM known) WHERE 10 * at_or_below >= k * payments GROUP BY ALL
), binned AS (
  SELECT payment_currency, period_start, unnest(range(10)) AS bin,
    (SELECT count(*) FROM deciles d WHERE d.payment_currency = p.payment_currency AND d.cut < p.amount) AS own_bin
  FROM known p
), counts AS (
  SELECT payment_currency, period_start, bin, count(*) FILTER (bin = own_bin) AS in_bin, count(*) AS in_week
  FROM binned GROUP BY ALL
), shares AS (
  SELECT *, (in_bin + 0.5) / (in_week + 5) AS p, (sum(in_bin) OVER overall + 0.5) / (sum(in_week) OVER overall + 5) AS q
  FROM counts WINDOW overall AS (PARTITION BY payment_currency, bin)
)
SELECT payment_currency, period_start, in_week AS transaction_count, sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY ALL
