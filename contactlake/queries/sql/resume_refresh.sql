SELECT table_name, stored_rows AS row_count FROM {{reload_base_tables}}
UNION ALL
SELECT 'flattened_data', count(*) FROM {{search_rows}}
