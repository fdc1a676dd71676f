SELECT c.* RENAME (url AS url_contact), e.* EXCLUDE (place_id) RENAME (url AS url_entity),
    (SELECT list(name ORDER BY row_no) FROM {{clean_techstacks}} t WHERE t.place_id = c.place_id) AS tech_names,
    a.external_id AS sfdc_id, b.external_id AS hubspot_id
FROM {{clean_contacts}} c
LEFT JOIN {{clean_entities}} e ON e.place_id IS NOT DISTINCT FROM c.place_id
LEFT JOIN (FROM {{clean_crm_mappings}} WHERE tenant = 'a') a ON a.place_id IS NOT DISTINCT FROM c.place_id
LEFT JOIN (FROM {{clean_crm_mappings}} WHERE tenant = 'b') b ON b.place_id IS NOT DISTINCT FROM c.place_id
WHERE EXISTS (FROM entities)
