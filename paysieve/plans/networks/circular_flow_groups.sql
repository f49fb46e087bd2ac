-- uses: weekly_legs
WITH RECURSIVE reach AS (
  SELECT period_start, payment_currency, payer, payee FROM weekly_legs
  UNION
  SELECT period_start, payment_currency, r.payer, l.payee
  FROM reach r JOIN weekly_legs l USING (period_start, payment_currency) WHERE l.payer = r.payee
), members AS (
  SELECT period_start, payment_currency, there.payer AS account, min(there.payee) AS group_id,
    count(*) AS group_accounts
  FROM reach there JOIN reach back USING (period_start, payment_currency)
  WHERE back.payer = there.payee AND back.payee = there.payer GROUP BY ALL
), inside AS (
  SELECT period_start, payment_currency, group_id, sum(total) AS internal_amount
  FROM weekly_legs JOIN members a USING (period_start, payment_currency)
  JOIN members b USING (period_start, payment_currency, group_id)
  WHERE a.account = payer AND b.account = payee GROUP BY ALL
)
SELECT members.*, internal_amount FROM members JOIN inside USING (period_start, payment_currency, group_id)
