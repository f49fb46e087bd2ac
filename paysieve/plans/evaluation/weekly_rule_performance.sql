-- uses: verdicts
WITH weeks AS (
  SELECT rule_name, date_trunc('week', transaction_date)::DATE AS period_start,
    count(*) AS total_transactions, count(*) FILTER (flag = 1) AS alerted_transactions,
    count(*) FILTER (cell = 'TP') AS true_positives, count(*) FILTER (cell = 'FP') AS false_positives,
    count(*) FILTER (cell = 'FN') AS false_negatives, count(*) FILTER (cell = 'TN') AS true_negatives
  FROM verdicts WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT rule_name, period_start,
  (SELECT count(*) FROM unified_alerts a
   WHERE a.period_start = w.period_start AND w.rule_name IN (a.rule_name, 'ALL_RULES')) AS total_alerts,
  * EXCLUDE (rule_name, period_start),
  true_positives / nullif(true_positives + false_positives, 0) AS "precision",
  true_positives / nullif(true_positives + false_negatives, 0) AS recall,
  true_positives / nullif(true_positives + (false_positives + false_negatives) / 2, 0) AS f1_score,
  alerted_transactions / nullif(total_transactions, 0) AS alert_rate,
  (SELECT sum(e.true_positives) / nullif(sum(e.true_positives + e.false_positives), 0) FROM weeks e
   WHERE e.rule_name = w.rule_name AND w.period_start - e.period_start BETWEEN 0 AND 21) AS precision_4_weeks
FROM weeks w
