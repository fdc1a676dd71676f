WITH classified AS (
    SELECT id, (SELECT count(*) FROM {{search_rows}} WHERE contact_id = id) AS found, count(place_id) AS placed
    FROM contacts GROUP BY id
)
SELECT outcome, count(id) AS contact_count, coalesce(sum(found), 0)::BIGINT AS search_rows
FROM unnest(['multiplied', 'single', 'no_place', 'unknown_place']) AS outcomes(outcome)
LEFT JOIN classified ON outcome = CASE
    WHEN found > 1 THEN 'multiplied' WHEN found = 1 THEN 'single' WHEN placed = 0 THEN 'no_place' ELSE 'unknown_place'
END
GROUP BY outcome
