-- uses: column_quality
SELECT column_position, column_name, data_type, non_null_count FROM column_quality
