-- uses: unified_alerts
SELECT coalesce(a.rule_name, 'ALL_RULES') AS rule_name, count(*) AS total_alerts
FROM unified_alerts a GROUP BY ROLLUP (a.rule_name)
