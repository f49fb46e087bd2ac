-- uses: baseline_totals
SELECT receiver_account, period_start, payment_currency, total_amount, count(*) FILTER (earlier > 0) AS baseline_weeks,
  avg(earlier) AS baseline_mean, if(min(earlier) = max(earlier), 0, stddev_samp(earlier)) AS baseline_stddev,
  avg(total_amount - earlier) / nullif(baseline_stddev, 0) AS z_score
FROM baseline_totals GROUP BY 1, 2, 3, 4
