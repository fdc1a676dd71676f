SELECT *, list_filter([
    if((lat IS NULL) <> (long IS NULL) OR abs(lat) > 90 OR abs(long) > 180, 'bad_coordinates', NULL),
    if(parent_id IS NOT NULL AND (parent_id = place_id OR parent_id NOT IN (SELECT place_id FROM {{places}})),
        'bad_parent', NULL),
    if(pop_estimate_2022 < 0, 'bad_population', NULL),
    if(place_id IS NULL, 'no_place_id', NULL),
    if(count(place_id) OVER (PARTITION BY place_id) > 1, 'repeated_place_id', NULL)
], lambda rule: rule IS NOT NULL) AS problems
FROM {{clean_entities}}
QUALIFY len(problems) > 0
