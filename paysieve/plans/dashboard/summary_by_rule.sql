-- uses: dashboard_summary
SELECT * FROM dashboard_summary WHERE rule_name <> 'ALL_RULES'
