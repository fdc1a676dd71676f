-- The search rows after the contact feed alone, without document.
FROM {{flattened({{merge_contact_changes}}, {{clean_entities}}, {{clean_techstacks}}, {{clean_crm_mappings}})}}
