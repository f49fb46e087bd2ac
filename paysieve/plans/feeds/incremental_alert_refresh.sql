-- uses: unified_alerts, unified_alerts over history_and_feed
SELECT coalesce(o.rule_name, n.rule_name) AS rule_name,
  coalesce(o.alerted_account, n.alerted_account) AS alerted_account,
  coalesce(o.related_account, n.related_account) AS related_account,
  coalesce(o.period_start, n.period_start) AS period_start,
  coalesce(o.payment_currency, n.payment_currency) AS payment_currency,
  CASE WHEN o.rule_name IS NULL THEN 'added' WHEN n.rule_name IS NULL THEN 'withdrawn'
    WHEN o IS DISTINCT FROM n THEN 'changed' ELSE 'unchanged' END AS change_type,
  o.transaction_count AS old_transaction_count, n.transaction_count AS new_transaction_count,
  o.total_amount AS old_total_amount, n.total_amount AS new_total_amount
FROM unified_alerts o FULL JOIN unified_alerts_over_history_and_feed n
  ON (o.rule_name, o.alerted_account, o.related_account, o.period_start, o.payment_currency)
  IS NOT DISTINCT FROM (n.rule_name, n.alerted_account, n.related_account, n.period_start, n.payment_currency)
