-- uses: baseline_totals, verdicts
WITH usual AS (
  SELECT receiver_account, period_start, payment_currency, true AS is_usual FROM baseline_totals
  GROUP BY ALL HAVING 4 * max(total_amount) <= sum(earlier)
), alerts AS (
  SELECT rule_name, is_usual FROM (SELECT *, alerted_account AS receiver_account FROM unified_alerts)
  LEFT JOIN usual USING (receiver_account, period_start, payment_currency)
), kept AS (
  SELECT rule_name, is_laundering, if(is_usual, 0, v.flag) AS flag
  FROM (SELECT *, date_trunc('week', transaction_date)::DATE AS period_start FROM verdicts) v
  LEFT JOIN usual USING (receiver_account, period_start, payment_currency)
), counts AS (
  SELECT rule_name,
    count(*) AS total_transactions, count(*) FILTER (flag = 1) AS alerted_transactions,
    count(*) FILTER (cell = 'TP') AS true_positives, count(*) FILTER (cell = 'FP') AS false_positives,
    count(*) FILTER (cell = 'FN') AS false_negatives, count(*) FILTER (cell = 'TN') AS true_negatives
  FROM (SELECT *, CASE is_laundering WHEN 1 THEN if(flag = 1, 'TP', 'FN') WHEN 0 THEN if(flag = 1, 'FP', 'TN') END
    AS cell FROM kept)
  GROUP BY ALL
)
SELECT rule_name,
  (SELECT count(*) - count(is_usual) FROM alerts a WHERE c.rule_name IN (a.rule_name, 'ALL_RULES')) AS kept_alerts,
  (SELECT count(is_usual) FROM alerts a WHERE c.rule_name IN (a.rule_name, 'ALL_RULES')) AS suppressed_alerts,
  * EXCLUDE (rule_name),
  true_positives / nullif(true_positives + false_positives, 0) AS "precision",
  true_positives / nullif(true_positives + false_negatives, 0) AS recall,
  true_positives / nullif(true_positives + (false_positives + false_negatives) / 2, 0) AS f1_score,
  alerted_transactions / nullif(total_transactions, 0) AS alert_rate
FROM counts c
