-- uses: ranked_amounts
WITH main AS (
  SELECT standard_threshold, count(*) FILTER (amount <= standard_threshold) AS below, count(*) AS size
  FROM (SELECT *, unnest([4000, 5000, 6000, 10000, 25000])::BIGINT AS standard_threshold FROM ranked_amounts)
  WHERE payment_currency = (SELECT payment_currency FROM ranked_amounts ORDER BY payments DESC,
    payment_currency LIMIT 1)
  GROUP BY ALL
)
SELECT payment_currency, standard_threshold, below / size AS main_share, payments AS transaction_count,
  min(amount) AS calibrated_threshold
FROM ranked_amounts JOIN main ON place * size >= payments * below GROUP BY ALL
