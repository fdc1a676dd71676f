SELECT *, {{kilometres(39.5, -98, lat, long)}} AS distance_km
FROM {{search_rows}}
WHERE contains(title, 'clerk') AND abs(lat) <= 90 AND abs(long) <= 180 AND distance_km <= 100
