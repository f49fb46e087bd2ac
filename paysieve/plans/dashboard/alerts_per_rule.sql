-- uses: unified_alerts
SELECT rule_name, count(*) AS total_alerts, count(DISTINCT alert_id) AS distinct_alerts FROM unified_alerts GROUP BY ALL
