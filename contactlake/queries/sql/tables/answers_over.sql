-- The answer to every request over search rows with documents.
WITH requests AS (
    SELECT * RENAME (document AS wanted), lower({{trimmed(term)}}) AS tenant,
        comparison IN ('>', '>=', '<', '<=') AND NOT isnan(threshold) AS has_bound,
        coalesce(CASE kind
            WHEN 'contains' THEN term IS NOT NULL
                AND field_name IN ('emails', 'title', 'display_name', 'tech_names', 'sfdc_id', 'hubspot_id')
            WHEN 'range' THEN has_bound AND field_name IN ('contact_id', 'pop_estimate_2022', 'lat', 'long')
            WHEN 'filter' THEN has_bound AND term IS NOT NULL AND tech_term IS NOT NULL
            WHEN 'crm' THEN tenant IN ('a', 'b', 'all')
            WHEN 'text' THEN term IS NOT NULL
        END, false) AS valid
    FROM {{with_document({{request_texts}})}}
), tried AS (
    SELECT *,
        CASE field_name
            WHEN 'emails' THEN emails WHEN 'title' THEN title WHEN 'display_name' THEN display_name
            WHEN 'tech_names' THEN tech_names WHEN 'sfdc_id' THEN sfdc_id WHEN 'hubspot_id' THEN hubspot_id
        END AS searched,
        CASE field_name
            WHEN 'contact_id' THEN contact_id WHEN 'pop_estimate_2022' THEN pop_estimate_2022
            WHEN 'lat' THEN lat WHEN 'long' THEN long
        END AS measured
    FROM requests, $1 WHERE valid
), answers AS (
    SELECT request_id, count(*) AS matches, min(contact_id, 10) AS preview_ids
    FROM tried
    WHERE CASE kind
        WHEN 'contains' THEN {{holds_term(searched, term)}}
        WHEN 'range' THEN {{passes_bound(measured)}}
        WHEN 'filter' THEN {{holds_term(emails, term)}} AND {{holds_term(tech_names, tech_term)}}
            AND {{passes_bound(pop_estimate_2022)}}
        WHEN 'crm' THEN (tenant <> 'b' AND sfdc_id IS NOT NULL) OR (tenant <> 'a' AND hubspot_id IS NOT NULL)
        ELSE len(wanted) > 0 AND list_has_all(document, wanted)
    END
    GROUP BY request_id
)
SELECT request_id, valid, if(valid, coalesce(matches, 0), NULL) AS matches,
    if(valid, coalesce(preview_ids, []), NULL) AS preview_ids
FROM requests LEFT JOIN answers USING (request_id)
