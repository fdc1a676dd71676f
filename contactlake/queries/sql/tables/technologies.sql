-- Each place's distinct lower-cased technologies.
SELECT DISTINCT place_id, lower(name) AS technology FROM {{clean_techstacks}} WHERE place_id IS NOT NULL AND name <> ''
