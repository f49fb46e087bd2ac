-- uses: setting_alerts
WITH all_illicit AS (
  SELECT transaction_date >= DATE '2025-02-24' AS is_test, count(*) AS to_find
  FROM staged_transactions WHERE is_laundering = 1 GROUP BY ALL
), sides AS (
  SELECT rule_name, setting_id, is_test, count(covered) AS alerts, coalesce(sum(covered), 0) AS alerted,
    coalesce(sum(illicit), 0) AS hits, coalesce(sum(illicit + normal), 0) AS judged,
    coalesce(max(to_find), 0) AS sought,
    2 * hits / nullif(judged + sought, 0) AS f1
  FROM (SELECT *, unnest([false, true]) AS is_test FROM rule_settings WHERE rule_name IN ('STRUCTURING', 'SMURFING'))
  LEFT JOIN (SELECT *, period_start >= DATE '2025-02-24' AS is_test FROM setting_alerts) USING (setting_id, is_test)
  LEFT JOIN all_illicit USING (is_test)
  GROUP BY rule_name, setting_id, is_test
), standard AS (
  SELECT rule_name, sum(illicit) AS hits, sum(illicit + normal) AS judged
  FROM covering_groups WHERE failures IS NULL AND period_start >= DATE '2025-02-24' GROUP BY ALL
)
SELECT rule_name, setting_id, train.f1 AS train_f1_score, test.alerts AS test_alerts,
  test.hits / nullif(test.judged, 0) AS test_precision, test.hits / nullif(test.sought, 0) AS test_recall,
  test.f1 AS test_f1_score,
  2 * coalesce(standard.hits, 0) / nullif(coalesce(standard.judged, 0) + test.sought, 0) AS standard_test_f1_score
FROM sides train JOIN sides test USING (rule_name, setting_id) LEFT JOIN standard USING (rule_name)
WHERE test.is_test AND NOT train.is_test
QUALIFY row_number() OVER (PARTITION BY rule_name ORDER BY train.f1 DESC NULLS LAST, train.alerted, setting_id) = 1
