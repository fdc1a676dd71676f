SELECT state_abbr, count(DISTINCT id) AS contact_count, count(DISTINCT place_id) AS place_count
FROM {{clean_contacts}} JOIN {{clean_entities}} USING (place_id)
WHERE id IN (SELECT contact_id FROM {{search_title}} WHERE pop_estimate_2022 > 10000)
GROUP BY state_abbr
