-- The alerts of each candidate setting.
-- uses: covering_groups
SELECT setting_id, period_start, covered, illicit, normal
FROM rule_settings JOIN covering_groups USING (rule_name)
WHERE (min_count IS NULL OR transaction_count >= min_count) AND (max_count IS NULL OR transaction_count <= max_count)
  AND (min_spread IS NULL OR spread >= min_spread) AND (min_span_hours IS NULL OR span >= min_span_hours)
  AND (min_total IS NULL OR total_amount >= min_total) AND (max_total IS NULL OR total_amount <= max_total)
  AND (max_average IS NULL OR average_amount <= max_average)
  AND (max_single IS NULL OR max_individual_amount <= max_single)
