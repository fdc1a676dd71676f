SELECT family.place_id, count(*) AS family_size, sum(contact_count)::BIGINT AS family_contacts,
    count(*) FILTER (list_contains(tenants, 'a')) AS family_mapped
FROM {{ancestors}} family JOIN {{place_facts}} facts ON facts.place_id = member
GROUP BY family.place_id
