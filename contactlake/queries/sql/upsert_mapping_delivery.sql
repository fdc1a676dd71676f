WITH stored AS (
    SELECT tenant, external_id, list_sort(list(place_id)) AS old FROM {{clean_crm_mappings}} GROUP BY ALL
), delivered AS (
    SELECT tenant, external_id, list_sort(list(place_id)) AS new FROM {{ingested_mappings}} GROUP BY ALL
), found AS (
    SELECT tenant, external_id, count(*) AS search_rows FROM (
        SELECT unnest(['a', 'b']) AS tenant, unnest([sfdc_id, hubspot_id]) AS external_id
        FROM {{flattened({{clean_contacts}}, {{clean_entities}}, {{clean_techstacks}}, {{upserted_mappings}})}}
    ) GROUP BY ALL
)
SELECT tenant, external_id, place_id,
    CASE WHEN new IS NULL THEN 'untouched' WHEN old IS NULL THEN 'inserted' WHEN old = new THEN 'unchanged'
        ELSE 'updated' END AS status,
    coalesce(found.search_rows, 0) AS search_rows
FROM {{upserted_mappings}}
LEFT JOIN stored USING (tenant, external_id)
LEFT JOIN delivered USING (tenant, external_id)
LEFT JOIN found USING (tenant, external_id)
