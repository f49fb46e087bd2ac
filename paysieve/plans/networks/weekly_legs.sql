-- What each account pays each other one per week and currency.
-- uses: rule_input_table
SELECT period_start, payment_currency, sender_account AS payer, receiver_account AS payee, sum(amount) AS total
FROM rule_input_table
WHERE sender_account <> receiver_account AND period_start IS NOT NULL AND payment_currency IS NOT NULL GROUP BY ALL
