-- The delivered technology rows, typed.
SELECT {{whole_number(cell['place_id'])}} AS place_id, cell['name'] AS name, cell['type'] AS type
FROM {{csv_rows}} WHERE dataset = 'techstacks'
