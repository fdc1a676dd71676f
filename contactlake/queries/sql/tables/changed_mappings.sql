-- The cleaned mappings after their whole feed.
WITH latest AS (
    FROM (SELECT * REPLACE ({{cleaned(tenant)}} AS tenant, {{cleaned(external_id)}} AS external_id) FROM mapping_changes)
    WHERE tenant IN ('a', 'b') AND external_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant, external_id ORDER BY changed_at DESC, change_id DESC) = 1
)
FROM {{clean_crm_mappings}} ANTI JOIN latest USING (tenant, external_id)
UNION ALL
SELECT tenant, external_id, place_id FROM latest WHERE op <> 'delete'
