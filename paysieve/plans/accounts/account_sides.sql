-- Each positive payment as its sender sees it and as its receiver does.
-- uses: positive_amounts
SELECT * FROM (
  SELECT sender_account AS account, receiver_account AS other, true AS is_sent, * FROM positive_amounts
  UNION ALL SELECT receiver_account, sender_account, false, * FROM positive_amounts
) WHERE account IS NOT NULL
