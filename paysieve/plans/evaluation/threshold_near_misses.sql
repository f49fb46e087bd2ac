-- uses: tested_groups
SELECT rule_name, alerted_account AS receiver_account, related_account AS sender_account, period_start,
  payment_currency,
  failures[1].name AS failed_condition, failures[1].observed::DECIMAL(38, 9) AS observed_value,
  failures[1].bound::DECIMAL(38, 9) AS threshold_value
FROM tested_groups WHERE len(failures) = 1
