SELECT date_raw, time_raw,
  CASE WHEN regexp_full_match(date_raw, '\d{4}-\d\d?-\d\d?') AND date_raw >= '0001'
    AND regexp_full_match(time_raw, '([01]?\d|2[0-3])(:[0-5]?\d){2}')
    THEN try_strptime(date_raw || ' ' || time_raw, '%Y-%m-%d %H:%M:%S') END AS transaction_timestamp
FROM raw_transactions
