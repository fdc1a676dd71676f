SELECT *, count(*) AS row_count FROM (
    SELECT 'contacts' AS table_name, 'place_id' AS column_name, place_id AS missing_place_id FROM {{clean_contacts}}
    UNION ALL SELECT 'techstacks', 'place_id', place_id FROM {{clean_techstacks}}
    UNION ALL SELECT 'customer' || tenant, 'place_id', place_id FROM {{clean_crm_mappings}}
    UNION ALL SELECT 'entities', 'parent_id', parent_id FROM {{clean_entities}}
) WHERE missing_place_id IS NOT NULL AND missing_place_id NOT IN (SELECT place_id FROM {{places}}) GROUP BY ALL
