SELECT *, coalesce(place_id IN (SELECT place_id FROM entities), false) AS known_place FROM {{clean_contacts}}
