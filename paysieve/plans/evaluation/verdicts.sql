-- Each payment under each rule and under both, with its cell of the confusion matrix.
-- uses: transaction_flags
SELECT *, CASE is_laundering WHEN 1 THEN if(flag = 1, 'TP', 'FN') WHEN 0 THEN if(flag = 1, 'FP', 'TN') END AS cell
FROM (
  SELECT *, unnest(['STRUCTURING', 'SMURFING', 'ALL_RULES']) AS rule_name,
    unnest([structuring_alerted, smurfing_alerted, is_alerted]) AS flag
  FROM transaction_flags
)
