SELECT *, count(*) AS row_count FROM (
    SELECT 'contacts' AS table_name, 'id' AS column_name, id::VARCHAR AS key_value FROM {{clean_contacts}}
    UNION ALL SELECT 'entities', 'place_id', place_id::VARCHAR FROM {{clean_entities}}
    UNION ALL SELECT 'customer' || tenant, if(tenant = 'a', 'sfdc_id', 'hubspot_id'), external_id
        FROM {{clean_crm_mappings}}
    UNION ALL SELECT 'customer' || tenant, 'place_id', place_id::VARCHAR FROM {{clean_crm_mappings}}
) WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
