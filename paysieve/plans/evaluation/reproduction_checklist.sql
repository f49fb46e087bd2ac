-- uses: summary_report, confusion_matrix
WITH known(check_name, by_subject) AS (VALUES
  ('total_transactions', [9504852, 9504852, 9504852]), ('total_alerts', [8754, 13701, 22455]),
  ('alerted_transactions', [87030, 47344, 128463]), ('true_positives', [1141, 536, 1677]),
  ('false_positives', [85889, 46808, 126786]), ('false_negatives', [8732, 9337, 8196]),
  ('true_negatives', [9409090, 9448171, 9368193]), ('precision_pct', [1.3110, 1.1321, 1.3054]),
  ('recall_pct', [11.5568, 5.4289, 16.9857]), ('f1_score_pct', [2.3549, 1.8736, 2.4245]),
  ('alert_rate_pct', [0.9156, 0.4981, 1.3516]), ('precision_lift', [12.62, 10.90, 12.57])
),
wanted AS (
  SELECT unnest(['STRUCTURING', 'SMURFING', 'ALL_RULES']) AS subject, check_name, unnest(by_subject) AS expected FROM known
),
measured AS (
  UNPIVOT (
    SELECT rule_name AS subject, COLUMNS(* EXCLUDE (rule_name))::DECIMAL(38, 4)
    FROM (FROM summary_report JOIN (SELECT rule_name, true_negatives FROM confusion_matrix) USING (rule_name))
  ) ON COLUMNS(* EXCLUDE (subject)) INTO NAME check_name VALUE actual
),
checks AS (
  SELECT subject, check_name, actual, expected FROM wanted LEFT JOIN measured USING (subject, check_name)
  UNION ALL SELECT column_name, 'is_text', (column_type = 'VARCHAR')::INT, 1 FROM (DESCRIBE raw_transactions)
)
SELECT subject, check_name, actual, expected::DECIMAL(38, 4) AS expected, coalesce(actual = expected, false) AS passed
FROM checks
