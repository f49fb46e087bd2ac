-- uses: export_records
SELECT file_name, accepted,
  count(*) - 1 AS data_lines,
  count(*) FILTER (NOT is_header AND is_empty) AS empty_lines,
  count(*) FILTER (NOT is_header AND NOT is_empty AND NOT lands) AS rejected_lines,
  count(*) FILTER (lands) AS landed_rows
FROM export_records GROUP BY ALL
