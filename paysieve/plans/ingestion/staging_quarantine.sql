-- uses: typed_rows
SELECT COLUMNS('_raw$'), [reason FOR reason IN [
    CASE WHEN transaction_date IS NULL THEN 'date' END,
    CASE WHEN transaction_time IS NULL THEN 'time' END,
    CASE WHEN sender_account IS NULL OR sender_account = '' THEN 'sender' END,
    CASE WHEN receiver_account IS NULL OR receiver_account = '' THEN 'receiver' END,
    CASE WHEN payment_currency IS NULL OR payment_currency = '' THEN 'currency' END,
    CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN amount <= 0 THEN 'not_positive' END,
    CASE WHEN coalesce(is_laundering, -1) NOT IN (0, 1) THEN 'label' END
  ] IF reason IS NOT NULL] AS reasons
FROM typed_rows WHERE len(reasons) > 0
