SELECT 'contacts' AS table_name, count(*) AS row_count, 10 AS column_count FROM contacts
UNION ALL SELECT 'entities', count(*), 12 FROM entities
UNION ALL SELECT 'techstacks', count(*), 4 FROM techstacks
UNION ALL SELECT 'customera', count(*), 2 FROM customera
UNION ALL SELECT 'customerb', count(*), 2 FROM customerb
