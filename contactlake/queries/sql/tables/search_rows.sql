-- The search rows of the base tables, without document.
FROM {{flattened({{clean_contacts}}, {{clean_entities}}, {{clean_techstacks}}, {{clean_crm_mappings}})}}
