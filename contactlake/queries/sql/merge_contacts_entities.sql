SELECT c.* RENAME (url AS url_x), e.* EXCLUDE (place_id) RENAME (url AS url_y)
FROM {{present_contacts(contacts)}} c
LEFT JOIN {{present_entities(entities)}} e ON e.place_id IS NOT DISTINCT FROM c.place_id
