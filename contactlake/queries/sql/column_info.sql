SELECT table_name, column_name, ordinal, data_type, count(cell) AS non_null, count(is_cell) AS row_count, column_count
FROM {{raw_cells}} GROUP BY ALL
