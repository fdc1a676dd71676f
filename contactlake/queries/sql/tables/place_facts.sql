-- The places with their state, their number of contacts and the tenants that have them.
SELECT *, upper(state_abbr) AS state,
    (SELECT count(DISTINCT id) FROM contacts c WHERE c.place_id = p.place_id) AS contact_count,
    coalesce((
        SELECT list(tenant) FROM {{clean_crm_mappings}} m WHERE m.place_id = p.place_id AND external_id IS NOT NULL
    ), []) AS tenants
FROM {{places}} p
