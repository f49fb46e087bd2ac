-- The inclusive bounds of the standard rules, in the order in which they are tested.
SELECT * FROM (VALUES
  ('STRUCTURING', 1, 'min_count', 3),
  ('STRUCTURING', 2, 'min_spread', 3),
  ('STRUCTURING', 3, 'min_total', 10000),
  ('STRUCTURING', 4, 'max_single', 10000),
  ('SMURFING', 1, 'min_count', 3),
  ('SMURFING', 2, 'max_count', 8),
  ('SMURFING', 3, 'min_spread', 3),
  ('SMURFING', 4, 'min_total', 6000),
  ('SMURFING', 5, 'max_total', 25000),
  ('SMURFING', 6, 'max_average', 4000),
  ('SMURFING', 7, 'max_single', 5000),
  ('SMURFING', 8, 'min_span_hours', 48)
) AS bounds(rule_name, place, bound_name, bound)
