-- The search rows after all four feeds, without document.
FROM {{flattened({{merge_contact_changes}}, {{changed_entities}}, {{changed_techstacks}}, {{changed_mappings}})}}
