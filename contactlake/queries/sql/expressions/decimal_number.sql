-- The finite number in a CSV field.
list_filter(
    [TRY_CAST(regexp_extract({{trimmed($1)}}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)],
    lambda number: isfinite(number)
)[1]
