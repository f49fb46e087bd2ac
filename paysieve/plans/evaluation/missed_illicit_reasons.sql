-- uses: verdicts, tested_groups
SELECT p.rule_name, p.transaction_pattern,
  CASE WHEN p.receiver_account IS NULL OR p.transaction_date IS NULL OR p.payment_currency IS NULL
      OR (p.rule_name = 'SMURFING' AND p.sender_account IS NULL) THEN 'null_key'
    WHEN g.rule_name IS NULL THEN 'no_positive_amount' ELSE g.failures[1].name END AS miss_reason,
  count(*) AS missed_transactions
FROM verdicts p
LEFT JOIN tested_groups g ON g.rule_name = p.rule_name AND g.alerted_account = p.receiver_account
  AND g.period_start = date_trunc('week', p.transaction_date) AND g.payment_currency = p.payment_currency
  AND g.related_account IS NOT DISTINCT FROM if(p.rule_name = 'SMURFING', p.sender_account, NULL)
WHERE p.cell = 'FN' AND p.rule_name <> 'ALL_RULES' GROUP BY ALL
