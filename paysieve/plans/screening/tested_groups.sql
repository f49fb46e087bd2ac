-- Each weekly group with the standard bounds that it fails, in order; null if it fails none.
-- uses: weekly_groups, standard_bounds
WITH tests AS (
  SELECT weekly_groups AS measures, place, bound_name, bound,
    CASE bound_name[5:] WHEN 'count' THEN transaction_count WHEN 'spread' THEN spread WHEN 'total' THEN total_amount
      WHEN 'average' THEN average_amount WHEN 'single' THEN max_individual_amount ELSE span END AS observed,
    coalesce(CASE WHEN bound_name LIKE 'min%' THEN observed >= bound ELSE observed <= bound END, false) AS met
  FROM weekly_groups JOIN standard_bounds USING (rule_name)
)
SELECT unnest(measures), failures
FROM (
  SELECT measures, list({'name': bound_name, 'observed': observed, 'bound': bound} ORDER BY place) FILTER (NOT met)
    AS failures
  FROM tests GROUP BY measures
)
