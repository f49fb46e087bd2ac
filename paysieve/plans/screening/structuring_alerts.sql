-- uses: unified_alerts
SELECT * EXCLUDE (related_account, active_days, activity_span_hours) FROM unified_alerts WHERE rule_name = 'STRUCTURING'
