-- uses: structuring_alerts, smurfing_alerts, summary_totals, summary_by_rule
SELECT 'stg_transactions' AS view_name, 13 AS column_count, count(*) AS row_count FROM staged_transactions
UNION ALL SELECT 'rule_structuring', 15, count(*) FROM structuring_alerts
UNION ALL SELECT 'rule_smurfing', 17, count(*) FROM smurfing_alerts
UNION ALL SELECT 'alerts', 18, count(*) FROM unified_alerts
UNION ALL SELECT 'rule_evaluation', 11, count(*) FROM rule_evaluation
UNION ALL SELECT 'dashboard_summary', 16, count(*) FROM dashboard_summary
UNION ALL SELECT 'dashboard_summary_totals', 15, count(*) FROM summary_totals
UNION ALL SELECT 'dashboard_summary_by_rule', 16, count(*) FROM summary_by_rule
