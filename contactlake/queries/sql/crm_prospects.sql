SELECT tenant, place_id,
    (row_number() OVER (PARTITION BY tenant, place_id ORDER BY created_at DESC NULLS LAST, id, emails, title))::INT
        AS contact_rank,
    display_name, id AS contact_id, emails, title, created_at
FROM {{place_facts}}
JOIN (SELECT DISTINCT place_id, id, emails, title, created_at FROM {{clean_contacts}}) USING (place_id)
JOIN unnest(['a', 'b']) AS known(tenant) ON NOT list_contains(tenants, tenant)
WHERE pop_estimate_2022 > 10000 AND emails <> '' AND contains(lower(title), 'finance')
    AND place_id IN (SELECT place_id FROM {{technologies}} WHERE contains(technology, 'accela'))
QUALIFY contact_rank <= 3
