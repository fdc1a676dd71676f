SELECT * EXCLUDE (document) FROM {{build_search_table}} WHERE list_has_all(document, ['financ', 'director'])
