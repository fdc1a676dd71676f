SELECT request_id, contact_id, emails, title, sfdc_id, hubspot_id
FROM {{with_document({{request_texts}})}} request, {{build_search_table}} hit
WHERE kind = 'text' AND len(request.document) > 0 AND list_has_all(hit.document, request.document)
