FROM {{clean_contacts}} WHERE id NOT IN (SELECT id FROM contact_changes)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at, published_at) FROM {{contact_values(contact_changes)}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'delete'
