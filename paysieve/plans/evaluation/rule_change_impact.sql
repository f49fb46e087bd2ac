-- uses: covering_groups, unified_alerts
WITH compared AS (
  SELECT *,
    coalesce((min_count IS NULL OR transaction_count >= min_count)
      AND (max_count IS NULL OR transaction_count <= max_count)
      AND (min_spread IS NULL OR spread >= min_spread) AND (min_span_hours IS NULL OR span >= min_span_hours)
      AND (min_total IS NULL OR total_amount >= min_total) AND (max_total IS NULL OR total_amount <= max_total)
      AND (max_average IS NULL OR average_amount <= max_average)
      AND (max_single IS NULL OR max_individual_amount <= max_single), false) AS proposed,
    EXISTS (FROM unified_alerts a WHERE a.rule_name = g.rule_name
      AND a.alerted_account IS NOT DISTINCT FROM g.alerted_account
      AND a.related_account IS NOT DISTINCT FROM g.related_account
      AND a.period_start IS NOT DISTINCT FROM g.period_start
      AND a.payment_currency IS NOT DISTINCT FROM g.payment_currency) AS present
  FROM rule_settings JOIN covering_groups g USING (rule_name)
)
SELECT setting_id, rule_name, alerted_account, related_account, period_start, payment_currency,
  if(proposed, 'added', 'withdrawn') AS change_type, transaction_count, total_amount, illicit AS illicit_transactions
FROM compared WHERE proposed != present
