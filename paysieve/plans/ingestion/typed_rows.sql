-- The raw rows with their typed values beside them.
SELECT * EXCLUDE (trimmed),
  CASE WHEN regexp_full_match(trimmed.date_raw, '\d{4}-\d\d?-\d\d?') AND trimmed.date_raw >= '0001'
    THEN try_cast(trimmed.date_raw AS DATE) END AS transaction_date,
  CASE WHEN regexp_full_match(trimmed.time_raw, '([01]?\d|2[0-3])(:[0-5]?\d){2}(\.\d{1,6})?')
    THEN replace(strftime(DATE '2000-01-01' + try_cast(trimmed.time_raw AS TIME), '%H:%M:%S.%f'), '.000000', '')
    END AS transaction_time,
  transaction_date + transaction_time::TIME AS transaction_datetime,
  trimmed.sender_account_raw AS sender_account,
  trimmed.receiver_account_raw AS receiver_account,
  CASE WHEN regexp_full_match(trimmed.amount_raw, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    THEN try_cast(trimmed.amount_raw AS DECIMAL(38, 9)) END AS amount,
  trimmed.payment_currency_raw AS payment_currency,
  trimmed.received_currency_raw AS received_currency,
  trimmed.sender_bank_location_raw AS sender_bank_location,
  trimmed.receiver_bank_location_raw AS receiver_bank_location,
  trimmed.payment_type_raw AS payment_type,
  CASE WHEN regexp_full_match(trimmed.is_laundering_raw, '[+-]?\d+')
    THEN try_cast(trimmed.is_laundering_raw AS BIGINT) END AS is_laundering,
  trimmed.laundering_type_raw AS transaction_pattern
FROM (
  SELECT *, struct_pack(UNPACK(regexp_replace(COLUMNS('.*_raw$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')))
    AS trimmed
  FROM raw_transactions
)
