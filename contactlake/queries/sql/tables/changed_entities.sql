-- The cleaned places after their whole feed.
FROM {{clean_entities}} ANTI JOIN entity_changes USING (place_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at, published_at) FROM {{entity_values(entity_changes)}}
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'delete'
