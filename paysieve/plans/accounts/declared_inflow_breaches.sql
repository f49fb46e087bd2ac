-- uses: positive_amounts, account_profile_merge
SELECT receiver_account, date_trunc('month', transaction_date)::DATE AS month_start, payment_currency,
  count(*) AS transaction_count, sum(amount) AS total_amount, record_id, declared_monthly_inflow
FROM positive_amounts JOIN account_profile_merge ON account = receiver_account AND declared_currency = payment_currency
  AND last_day(transaction_date) BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
GROUP BY 1, 2, 3, 6, 7 HAVING total_amount > 2 * declared_monthly_inflow::DECIMAL(38, 2)
