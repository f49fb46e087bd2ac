-- uses: alerts_per_rule
SELECT rule_name, distinct_alerts FROM alerts_per_rule
