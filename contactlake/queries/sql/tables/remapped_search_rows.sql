-- The search rows after the mapping feed, without document.
FROM {{flattened({{clean_contacts}}, {{clean_entities}}, {{clean_techstacks}}, {{changed_mappings}})}}
