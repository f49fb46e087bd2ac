-- uses: transaction_flags, rule_input_table
WITH fan_out AS (
  SELECT 'FAN_OUT' AS rule_name, sender_account, period_start, payment_currency FROM rule_input_table
  GROUP BY ALL HAVING count(DISTINCT receiver_account) >= 3 AND sum(amount) >= 10000 AND max(amount) <= 10000
), marked AS (
  SELECT p.*, (f.rule_name IS NOT NULL)::BIGINT AS fan_out_alerted
  FROM transaction_flags p LEFT JOIN fan_out f ON f.sender_account = p.sender_account
    AND f.payment_currency = p.payment_currency AND p.transaction_date - f.period_start BETWEEN 0 AND 6
), judged AS (
  SELECT *, CASE is_laundering WHEN 1 THEN if(flag = 1, 'TP', 'FN') WHEN 0 THEN if(flag = 1, 'FP', 'TN') END AS cell
  FROM (
    SELECT is_laundering, unnest(['STRUCTURING', 'SMURFING', 'FAN_OUT', 'ALL_RULES']) AS rule_name,
      unnest([structuring_alerted, smurfing_alerted, fan_out_alerted, greatest(is_alerted, fan_out_alerted)]) AS flag
    FROM marked
  )
), counts AS (
  SELECT rule_name,
    count(*) AS total_transactions, count(*) FILTER (flag = 1) AS alerted_transactions,
    count(*) FILTER (cell = 'TP') AS true_positives, count(*) FILTER (cell = 'FP') AS false_positives,
    count(*) FILTER (cell = 'FN') AS false_negatives, count(*) FILTER (cell = 'TN') AS true_negatives
  FROM judged GROUP BY ALL
), raised AS (
  SELECT rule_name FROM unified_alerts UNION ALL SELECT rule_name FROM fan_out
)
SELECT rule_name,
  nullif((SELECT count(*) FROM raised r WHERE c.rule_name IN (r.rule_name, 'ALL_RULES')),
    if(rule_name = 'ALL_RULES', NULL, 0)) AS total_alerts,
  total_transactions,
  true_positives + false_negatives AS total_illicit_transactions,
  total_transactions - total_illicit_transactions AS total_normal_transactions,
  * EXCLUDE (rule_name, total_transactions),
  true_positives / nullif(true_positives + false_positives, 0) AS "precision",
  true_positives / nullif(true_positives + false_negatives, 0) AS recall,
  true_positives / nullif(true_positives + (false_positives + false_negatives) / 2, 0) AS f1_score,
  alerted_transactions / nullif(total_transactions, 0) AS alert_rate,
  total_illicit_transactions / total_transactions AS dataset_laundering_rate,
  "precision" / nullif(dataset_laundering_rate, 0) AS precision_lift
FROM counts c
