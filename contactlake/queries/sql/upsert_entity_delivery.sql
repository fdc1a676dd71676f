WITH delivered AS (
    FROM {{ingest_entities_csv}} WHERE place_id IS NOT NULL
), differing AS (
    (FROM delivered EXCEPT FROM {{clean_entities}}) UNION (FROM {{clean_entities}} EXCEPT FROM delivered)
)
SELECT *, 'untouched' AS status FROM {{clean_entities}} ANTI JOIN delivered USING (place_id)
UNION ALL
SELECT *, CASE
    WHEN place_id NOT IN (SELECT place_id FROM {{places}}) THEN 'inserted'
    WHEN place_id IN (SELECT place_id FROM differing) THEN 'updated'
    ELSE 'unchanged'
END
FROM delivered
