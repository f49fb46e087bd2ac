-- uses: staged_transactions
SELECT count(amount) AS amount_count, avg(amount) AS amount_mean, stddev_samp(amount) AS amount_stddev,
  min(amount) AS amount_min, quantile_cont(amount::DOUBLE, 0.25) AS amount_p25,
  quantile_cont(amount::DOUBLE, 0.5) AS amount_p50, quantile_cont(amount::DOUBLE, 0.75) AS amount_p75,
  max(amount) AS amount_max
FROM staged_transactions
