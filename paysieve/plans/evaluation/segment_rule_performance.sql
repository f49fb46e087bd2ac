-- uses: verdicts
WITH segmented AS (
  SELECT rule_name, flag, cell,
    unnest(['payment_currency', 'payment_type', 'sender_bank_location', 'receiver_bank_location']) AS segment_column,
    unnest([payment_currency, payment_type, sender_bank_location, receiver_bank_location]) AS segment_value
  FROM verdicts
), segments AS (
  SELECT rule_name, segment_column, segment_value,
    count(*) AS total_transactions, count(*) FILTER (flag = 1) AS alerted_transactions,
    count(*) FILTER (cell = 'TP') AS true_positives, count(*) FILTER (cell = 'FP') AS false_positives,
    count(*) FILTER (cell = 'FN') AS false_negatives, count(*) FILTER (cell = 'TN') AS true_negatives
  FROM segmented GROUP BY ALL
)
SELECT *,
  true_positives / nullif(true_positives + false_positives, 0) AS "precision",
  true_positives / nullif(true_positives + false_negatives, 0) AS recall,
  true_positives / nullif(true_positives + (false_positives + false_negatives) / 2, 0) AS f1_score,
  alerted_transactions / nullif(total_transactions, 0) AS alert_rate
FROM segments
