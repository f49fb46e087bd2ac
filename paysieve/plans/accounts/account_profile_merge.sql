WITH trimmed AS (
  SELECT * EXCLUDE (account, declared_currency),
    regexp_replace(COLUMNS('^(account|declared_currency)$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
  FROM account_profiles
), versions AS (
  SELECT * FROM trimmed WHERE account IS NOT NULL AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account, valid_from ORDER BY recorded_at DESC, record_id DESC) = 1
)
SELECT account, valid_from,
  (SELECT min(n.valid_from) - 1 FROM versions n WHERE n.account = v.account AND n.valid_from > v.valid_from)
    AS valid_to,
  record_id, segment, risk_rating, declared_currency, declared_monthly_inflow
FROM versions v
