-- uses: weekly_legs
SELECT period_start, payment_currency, a.payer AS account_a, b.payer AS account_b, c.payer AS account_c,
  least(a.total, b.total, c.total) AS round_trip_amount
FROM weekly_legs a
JOIN weekly_legs b USING (period_start, payment_currency)
JOIN weekly_legs c USING (period_start, payment_currency)
WHERE a.payee = b.payer AND b.payee = c.payer AND c.payee = a.payer AND a.payer < b.payer AND a.payer < c.payer
