-- One row per place, with each column's greatest value.
SELECT place_id, max(COLUMNS(* EXCLUDE (place_id))) FROM {{clean_entities}} WHERE place_id IS NOT NULL GROUP BY place_id
