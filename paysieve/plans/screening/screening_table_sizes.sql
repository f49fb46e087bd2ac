-- The columns, rows and nulls of the five tables that a load stores.
-- uses: staged_transactions, unified_alerts, rule_evaluation, dashboard_summary
WITH filled(table_name, row_count, counts) AS (
  SELECT 'raw_transactions', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM raw_transactions
  UNION ALL SELECT 'stg_transactions', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM staged_transactions
  UNION ALL SELECT 'alerts', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM unified_alerts
  UNION ALL SELECT 'rule_evaluation', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM rule_evaluation
  UNION ALL SELECT 'dashboard_summary', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM dashboard_summary
)
SELECT table_name, len(counts)::INT AS column_count, row_count,
  (len(counts) * row_count - list_sum(counts))::BIGINT AS null_values, row_count AS file_rows
FROM filled
