-- Thirty equal population bins over a table of places. Doubling the values keeps half units exact.
WITH doubled AS (
    SELECT 2 * pop_estimate_2022::HUGEINT AS v FROM $1 WHERE pop_estimate_2022 IS NOT NULL
), bins AS (
    SELECT bin_no::INT AS bin_no, 30 * low + (bin_no - 1) * (high - low) AS from_edge,
        30 * low + bin_no * (high - low) AS to_edge
    FROM (SELECT min(v) - (min(v) = max(v))::INT AS low, max(v) + (min(v) = max(v))::INT AS high FROM doubled),
        range(1, 31) AS numbers(bin_no)
    WHERE low IS NOT NULL
)
SELECT bin_no, from_edge / 60 AS bin_low, to_edge / 60 AS bin_high,
    (SELECT count(*) FROM doubled WHERE 30 * v >= from_edge AND (30 * v < to_edge OR bin_no = 30)) AS row_count
FROM bins
