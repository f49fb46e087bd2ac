-- uses: unified_alerts
SELECT * FROM unified_alerts WHERE rule_name = 'SMURFING'
