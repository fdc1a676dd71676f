SELECT DISTINCT request_id, change_id, id AS contact_id, place_id, changed_at
FROM (
    SELECT *, CASE field_name WHEN 'title' THEN title WHEN 'emails' THEN emails END AS searched
    FROM search_requests, {{contact_values(contact_changes)}}
)
WHERE kind = 'contains' AND op <> 'delete' AND place_id IN (SELECT place_id FROM entities)
    AND {{holds_term(searched, term)}}
