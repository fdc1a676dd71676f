-- The search rows after all three feeds, without document.
FROM {{flattened({{merge_contact_changes}}, {{changed_entities}}, {{changed_techstacks}}, {{clean_crm_mappings}})}}
