-- The delivered technology rows, cleaned.
SELECT DISTINCT * FROM {{techstack_values({{csv_techstacks}})}}
