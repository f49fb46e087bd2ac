-- uses: unified_alerts
SELECT * EXCLUDE (distinct_senders) FROM unified_alerts WHERE rule_name = 'SMURFING'
