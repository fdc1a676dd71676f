-- The great-circle distance between two pairs of latitude and longitude.
2 * 6371 * asin(least(1, sqrt(greatest(0,
    pow(sin(radians($3 - $1) / 2), 2) + cos(radians($1)) * cos(radians($3)) * pow(sin(radians($4 - ($2)) / 2), 2)
))))
