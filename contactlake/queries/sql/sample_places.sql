SELECT (row_number() OVER (ORDER BY sha256('0:' || place_id)))::INT AS draw, place_id
FROM {{places}}
QUALIFY draw <= 5
