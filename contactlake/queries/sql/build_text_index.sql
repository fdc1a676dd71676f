SELECT lexeme, count(*) AS row_count, count(DISTINCT contact_id) AS contact_count,
    min(contact_id) AS first_contact_id, max(contact_id) AS last_contact_id
FROM (SELECT contact_id, unnest(document) AS lexeme FROM {{build_search_table}})
GROUP BY lexeme
