-- Each weekly group with the payments that an alert on it would cover.
-- uses: tested_groups, week_bucket
SELECT g.*, count(p.period_start) AS covered,
  count(*) FILTER (p.is_laundering = 1) AS illicit, count(*) FILTER (p.is_laundering = 0) AS normal
FROM tested_groups g
LEFT JOIN (SELECT *, unnest(['STRUCTURING', 'SMURFING']) AS rule_name FROM week_bucket) p
  ON p.rule_name = g.rule_name AND p.receiver_account = g.alerted_account
  AND p.period_start = g.period_start AND p.payment_currency = g.payment_currency
  AND if(p.rule_name = 'SMURFING', p.sender_account, '') = if(g.rule_name = 'SMURFING', g.related_account, '')
GROUP BY ALL
