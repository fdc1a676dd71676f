WITH located AS (
    SELECT place_id, lat, long, list_contains(tenants, 'a') AS is_mapped
    FROM {{place_facts}} WHERE abs(lat) <= 90 AND abs(long) <= 180
), pairs AS (
    SELECT p.place_id, m.place_id AS other, if(m.is_mapped, {{kilometres(p.lat, p.long, m.lat, m.long)}}, NULL) AS km
    FROM located p LEFT JOIN (FROM located WHERE is_mapped) m ON true
    WHERE NOT p.is_mapped
)
SELECT place_id, min({'km': round(km, 9), 'other': other}).other AS nearest_place_id, min(km) AS distance_km
FROM pairs GROUP BY place_id
