SELECT DISTINCT * FROM {{entity_values(entities)}}
