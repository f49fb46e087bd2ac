-- The positive payments of each currency, numbered by amount.
-- uses: positive_amounts
SELECT payment_currency, amount, row_number() OVER (PARTITION BY payment_currency ORDER BY amount) AS place,
  count(*) OVER (PARTITION BY payment_currency) AS payments
FROM positive_amounts WHERE payment_currency IS NOT NULL
