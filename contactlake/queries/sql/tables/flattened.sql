-- The search rows, without document, of cleaned contacts, entities, technologies and mappings.
SELECT c.id AS contact_id, lower(c.emails) AS emails, lower(c.title) AS title, lower(e.display_name) AS display_name,
    e.pop_estimate_2022, e.lat, e.long,
    coalesce(list_aggregate(list_sort(list(lower(t.name))), 'string_agg', ' '), '') AS tech_names,
    a.external_id AS sfdc_id, b.external_id AS hubspot_id
FROM $1 c
JOIN $2 e USING (place_id)
LEFT JOIN $3 t USING (place_id)
LEFT JOIN (FROM $4 WHERE tenant = 'a') a USING (place_id)
LEFT JOIN (FROM $4 WHERE tenant = 'b') b USING (place_id)
GROUP BY c.id, c.emails, c.title, e.display_name, e.pop_estimate_2022, e.lat, e.long, a.external_id, b.external_id
