-- uses: typed_rows
SELECT COLUMNS(lambda name: NOT ends_with(name, '_raw')) FROM typed_rows
