SELECT table_name, column_name, count(*) AS missing_count FROM {{raw_cells}} WHERE is_cell AND cell IS NULL GROUP BY ALL
