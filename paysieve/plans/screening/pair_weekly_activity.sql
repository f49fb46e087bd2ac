-- uses: weekly_groups
SELECT related_account AS sender_account,
  * EXCLUDE (rule_name, related_account)
    RENAME (alerted_account AS receiver_account, spread AS active_days, span AS activity_span_hours)
FROM weekly_groups WHERE rule_name = 'SMURFING'
