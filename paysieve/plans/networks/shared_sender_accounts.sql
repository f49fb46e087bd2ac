-- uses: transaction_flags
WITH feeders AS (
  SELECT receiver_account, sender_account, count(*) OVER (PARTITION BY receiver_account) AS size FROM transaction_flags
  WHERE structuring_alerted = 1 AND amount > 0 AND sender_account <> receiver_account GROUP BY 1, 2
)
SELECT a.receiver_account AS account_a, b.receiver_account AS account_b, count(*) AS shared_senders,
  count(*) / (max(a.size + b.size) - count(*)) AS overlap
FROM feeders a JOIN feeders b USING (sender_account)
WHERE a.receiver_account < b.receiver_account GROUP BY 1, 2 HAVING shared_senders >= 3
