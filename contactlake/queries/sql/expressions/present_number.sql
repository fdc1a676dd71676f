-- The number, or null if it is NaN. DuckDB may answer isnan from Parquet statistics, which leave NaN out.
CASE WHEN $1::VARCHAR NOT LIKE '%nan' THEN $1 END
