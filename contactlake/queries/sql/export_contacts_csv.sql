SELECT id, place_id, nullif(COLUMNS(* EXCLUDE (id, place_id, created_at)), '') AS "\0", created_at
FROM {{clean_contacts}}
