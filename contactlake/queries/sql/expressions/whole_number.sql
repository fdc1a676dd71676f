-- The 64-bit integer in a CSV field.
TRY_CAST(regexp_extract({{trimmed($1)}}, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT)
