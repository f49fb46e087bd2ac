-- uses: transaction_flags
WITH RECURSIVE ends AS (
  SELECT unnest([sender_account, receiver_account]) AS account, unnest([receiver_account, sender_account]) AS other,
    unnest([false, true]) AS receives
  FROM transaction_flags WHERE is_alerted = 1 AND sender_account <> receiver_account AND amount >= 1000
), labels(account, network_id) USING KEY (account) AS (
  SELECT DISTINCT account, account FROM ends
  UNION ALL
  SELECT e.other, min(news.network_id) FROM labels news JOIN ends e USING (account)
  JOIN recurring.labels known ON known.account = e.other AND news.network_id < known.network_id GROUP BY e.other
), networks AS (
  SELECT network_id, count(DISTINCT account) AS network_accounts,
    count(DISTINCT account) FILTER (receives) AS network_receivers, count(*) FILTER (receives) AS network_payments
  FROM labels JOIN ends USING (account) GROUP BY ALL
)
SELECT account, networks.* FROM labels JOIN networks USING (network_id)
