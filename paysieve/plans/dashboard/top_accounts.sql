-- uses: top_alerted_accounts
SELECT * EXCLUDE (rule_selection) FROM top_alerted_accounts WHERE rule_selection = 'ALL_RULES'
