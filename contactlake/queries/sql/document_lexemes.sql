SELECT contact_id, sfdc_id, hubspot_id, text AS document_text, document
FROM {{with_document({{with_text({{search_rows}})}})}}
