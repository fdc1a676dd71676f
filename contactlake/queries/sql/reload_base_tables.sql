FROM (VALUES
    ('contacts', (SELECT count(*) FROM contacts), (SELECT count(*) FROM {{clean_contacts}})),
    ('entities', (SELECT count(*) FROM entities), (SELECT count(*) FROM {{clean_entities}})),
    ('techstacks', (SELECT count(*) FROM techstacks), (SELECT count(*) FROM {{clean_techstacks}})),
    ('customera', (SELECT count(*) FROM customera), (SELECT count(*) FROM {{clean_crm_mappings}} WHERE tenant = 'a')),
    ('customerb', (SELECT count(*) FROM customerb), (SELECT count(*) FROM {{clean_crm_mappings}} WHERE tenant = 'b'))
) counts(table_name, raw_rows, stored_rows)
