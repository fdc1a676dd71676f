SELECT * EXCLUDE (text) FROM {{with_document({{with_text({{search_rows}})}})}}
