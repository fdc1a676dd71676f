SELECT DISTINCT * FROM {{entity_values({{csv_entities}})}}
