-- Every line of the archived exports, split into fields and judged against the header of its file.
WITH marked AS (
  SELECT file_name, line_no, line_text, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
  FROM export_lines
), split AS (
  SELECT file_name, line_no, is_header, text = '' AS is_empty,
    CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
      CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
      FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
  FROM (SELECT *, CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS text
    FROM marked)
), headers AS (
  SELECT file_name, [regexp_replace(lower(field), '_raw$', '') FOR field IN fields] AS names,
    [name FOR name IN names IF name IN (
      'date', 'time', 'sender_account', 'receiver_account', 'amount', 'payment_currency', 'received_currency',
      'sender_bank_location', 'receiver_bank_location', 'payment_type', 'is_laundering', 'laundering_type'
    )] AS known,
    coalesce(len(known) = 12 AND len(list_distinct(known)) = 12, false) AS accepted
  FROM split WHERE is_header
)
SELECT file_name, line_no, is_header, is_empty, fields, names, accepted,
  coalesce(accepted AND NOT is_header AND len(fields) = len(names), false) AS lands
FROM split JOIN headers USING (file_name)
