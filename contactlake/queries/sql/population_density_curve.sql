WITH sizes AS (
    SELECT pop_estimate_2022::DOUBLE AS v FROM entities WHERE pop_estimate_2022 IS NOT NULL
), grid AS (
    SELECT *, low + (point_no - 1) * (high - low) / 199 AS x
    FROM (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS low, max(v) AS high FROM sizes),
        range(1, 201) AS numbers(point_no)
    WHERE low < high
), curve AS (
    SELECT grid.*, sum(exp(-pow((x - v) / h, 2) / 2)) AS kernels FROM grid, sizes GROUP BY ALL
)
SELECT point_no::INT AS point_no, x AS population, if(estimate < 1e-200, 0, estimate) AS density,
    density * n * (high - low) / 30 AS scaled_count
FROM (SELECT *, kernels / (n * h * sqrt(2 * pi())) AS estimate FROM curve)
