-- uses: weekly_legs
SELECT period_start, payment_currency, fed.payer AS origin_account, onward.payee AS destination_account,
  count(*) AS go_between_count, sum(fed.total) AS split_amount, sum(onward.total) AS merged_amount
FROM weekly_legs fed
JOIN (FROM weekly_legs QUALIFY count(*) OVER (PARTITION BY period_start, payment_currency, payer) = 1) onward
  USING (period_start, payment_currency)
WHERE onward.payer = fed.payee AND onward.payee <> fed.payer GROUP BY ALL HAVING go_between_count >= 3
