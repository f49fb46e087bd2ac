-- uses: setting_alerts
WITH counts AS (
  SELECT setting_id, rule_name, count(covered) AS total_alerts,
    (SELECT count(*) FROM staged_transactions) AS total_transactions,
    coalesce(sum(covered), 0)::BIGINT AS alerted_transactions,
    coalesce(sum(illicit), 0)::BIGINT AS true_positives,
    coalesce(sum(normal), 0)::BIGINT AS false_positives,
    (SELECT count(*) FROM staged_transactions WHERE is_laundering = 1) - true_positives AS false_negatives,
    (SELECT count(*) FROM staged_transactions WHERE is_laundering = 0) - false_positives AS true_negatives
  FROM rule_settings LEFT JOIN setting_alerts USING (setting_id)
  WHERE rule_name IN ('STRUCTURING', 'SMURFING') GROUP BY setting_id, rule_name
)
SELECT * EXCLUDE (total_transactions),
  true_positives / nullif(true_positives + false_positives, 0) AS "precision",
  true_positives / nullif(true_positives + false_negatives, 0) AS recall,
  true_positives / nullif(true_positives + (false_positives + false_negatives) / 2, 0) AS f1_score,
  alerted_transactions / nullif(total_transactions, 0) AS alert_rate
FROM counts
