-- uses: weekly_groups
SELECT * EXCLUDE (rule_name, related_account, span)
  RENAME (alerted_account AS receiver_account, spread AS distinct_senders)
FROM weekly_groups WHERE rule_name = 'STRUCTURING'
