-- Every group is judged afresh at the end of every day of the feed.
-- uses: week_bucket over feed_messages
WITH standing AS (
  SELECT notice_date, rule_name, receiver_account AS alerted_account,
    if(rule_name = 'SMURFING', sender_account, NULL) AS related_account, period_start, payment_currency,
    count(*) AS transaction_count, sum(amount) AS total_amount,
    coalesce(if(rule_name = 'STRUCTURING',
      count(DISTINCT sender_account) >= 3 AND sum(amount) >= 10000 AND max(amount) <= 10000,
      count(*) <= 8 AND count(DISTINCT transaction_date) >= 3 AND max(amount) <= 5000
        AND sum(amount) BETWEEN 6000 AND 25000 AND sum(amount) < 4000.0000000005 * count(*)
        AND date_diff('hour', min(transaction_datetime), max(transaction_datetime)) >= 48), false) AS stands
  FROM (SELECT *, unnest(['STRUCTURING', 'SMURFING']) AS rule_name FROM week_bucket_over_feed_messages WHERE amount > 0)
  JOIN (SELECT DISTINCT posted_at::DATE AS notice_date FROM payment_feed) ON posted_at::DATE <= notice_date
  GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT notice_date, if(stands, 'RAISED', 'WITHDRAWN') AS notice_type, * EXCLUDE (notice_date, stands) FROM standing
QUALIFY stands <> lag(stands, 1, false) OVER (
  PARTITION BY rule_name, alerted_account, related_account, period_start, payment_currency ORDER BY notice_date
)
