SELECT request_id, contact_id, count(*) AS matches
FROM (
    SELECT *, CASE field_name WHEN 'title' THEN title WHEN 'emails' THEN emails END AS searched
    FROM search_requests, {{search_rows}} WHERE kind = 'contains'
)
WHERE {{holds_term(searched, term)}}
GROUP BY ALL
