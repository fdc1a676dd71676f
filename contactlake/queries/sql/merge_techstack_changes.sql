WITH keyed AS (
    SELECT place_id, name, type, count(row_no) > 0 AS was_present, max(changed_at) AS last_changed_at,
        coalesce(any_value(op ORDER BY changed_at DESC, change_id DESC) <> 'delete', true) AS is_present
    FROM (FROM {{clean_techstacks}} UNION ALL BY NAME FROM {{techstack_values(techstack_changes)}})
    GROUP BY place_id, name, type
)
SELECT place_id, name, type, if(was_present, if(is_present, 'kept', 'dropped'), 'adopted') AS status, last_changed_at
FROM keyed WHERE was_present OR is_present
