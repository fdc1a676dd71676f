SELECT DISTINCT tenant, external_id, owner_name, place_id, display_name, state_abbr
FROM (
    SELECT {{cleaned(tenant)}} AS tenant, {{cleaned(external_id)}} AS external_id, {{cleaned(owner_name)}} AS owner_name
    FROM crm_accounts
)
JOIN {{clean_crm_mappings}} USING (tenant, external_id)
JOIN {{places}} USING (place_id)
WHERE contains(lower(owner_name), 'bob')
