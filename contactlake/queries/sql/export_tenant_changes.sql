WITH earlier AS (
    SELECT tenant, external_id, contact_id, list_sort(list([emails, title, display_name, tech_names])) AS old
    FROM {{export_tenant_contacts}} GROUP BY ALL
), later AS (
    SELECT *, list_sort(list([emails, title, display_name, tech_names]) OVER link) AS new
    FROM {{exports_of({{synced_search_rows}})}}
    WINDOW link AS (PARTITION BY tenant, external_id, contact_id)
)
SELECT tenant, external_id, contact_id, emails, title, display_name, tech_names,
    CASE WHEN old IS NULL THEN 'add' WHEN new IS NULL THEN 'remove' ELSE 'update' END AS sync_action
FROM earlier FULL JOIN later USING (tenant, external_id, contact_id)
WHERE old IS DISTINCT FROM new
