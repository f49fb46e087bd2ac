-- uses: unified_alerts
SELECT rule_selection,
  (row_number() OVER (PARTITION BY rule_selection ORDER BY count(DISTINCT alert_id) DESC, alerted_account))::INT
    AS account_rank,
  alerted_account, count(DISTINCT alert_id) AS distinct_alerts
FROM (SELECT *, unnest([rule_name, 'ALL_RULES']) AS rule_selection FROM unified_alerts
  WHERE alerted_account IS NOT NULL)
GROUP BY rule_selection, alerted_account HAVING distinct_alerts > 0 QUALIFY account_rank <= 10
