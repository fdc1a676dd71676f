WITH cells AS (
    SELECT *, if(data_type = 'string', cell, NULL) AS word, if(data_type = 'string', NULL, cell)::DOUBLE AS number,
        count(word) OVER (PARTITION BY table_name, column_name, cell) AS frequency
    FROM {{raw_cells}}
)
SELECT table_name, column_name, count(cell) AS non_null,
    if(data_type = 'string', count(DISTINCT word), NULL) AS distinct_count,
    first(word ORDER BY frequency DESC, word) AS top_value, nullif(max(frequency), 0) AS top_count,
    avg(number) AS mean, stddev_samp(number) AS std_dev, min(number) AS min_value, quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.75) AS p75, max(number) AS max_value
FROM cells GROUP BY table_name, column_name, data_type
