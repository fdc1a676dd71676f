WITH earlier AS (
    SELECT unnest(document) AS lexeme, contact_id FROM {{build_search_table}}
), later AS (
    SELECT unnest(document) AS lexeme, contact_id FROM {{incremental_search_refresh}}
)
SELECT *, 'add' AS index_action FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'remove' FROM (FROM earlier EXCEPT FROM later)
