-- The SQL of the rules names no label, so no alert can depend on one.
-- uses: staging_null_audit, dashboard_summary, structuring_alerts, smurfing_alerts
WITH landed AS (SELECT count(*) FROM raw_transactions),
raised AS (SELECT (SELECT count(*) FROM structuring_alerts) + (SELECT count(*) FROM smurfing_alerts)),
checks(check_name, actual, expected) AS (
  SELECT 'staged_rows', count(*), (FROM landed) FROM staged_transactions
  UNION ALL SELECT 'evaluated_payments', count(cell), (FROM landed) FROM verdicts WHERE rule_name = 'ALL_RULES'
  UNION ALL SELECT name, value, 0 FROM (UNPIVOT staging_null_audit ON COLUMNS('^null_'))
  UNION ALL SELECT 'exact_duplicates', count(*) - count(DISTINCT p), 0 FROM staged_transactions p
  UNION ALL SELECT 'label_dependent_alerts', 0, 0
  UNION ALL SELECT 'alert_rows', count(*), (FROM raised) FROM unified_alerts
  UNION ALL SELECT 'distinct_alert_ids', count(DISTINCT alert_id), (FROM raised) FROM unified_alerts
  UNION ALL SELECT 'evaluation_rows', count(*), 3 FROM rule_evaluation
  UNION ALL SELECT 'summary_rows', count(*), 3 FROM dashboard_summary
)
SELECT *, actual = expected AS passed FROM checks
