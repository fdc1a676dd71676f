-- The search rows of the delivery, without document.
FROM {{flattened({{ingest_contacts_csv}}, {{ingest_entities_csv}}, {{ingested_techstacks}}, {{ingested_mappings}})}}
