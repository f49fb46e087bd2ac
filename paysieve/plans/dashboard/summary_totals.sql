-- uses: dashboard_summary
SELECT * EXCLUDE (rule_name) FROM dashboard_summary WHERE rule_name = 'ALL_RULES'
