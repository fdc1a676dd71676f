-- What each tenant is sent of some search rows.
FROM (
    SELECT DISTINCT unnest(['a', 'b']) AS tenant, unnest([sfdc_id, hubspot_id]) AS external_id,
        contact_id, emails, title, display_name, tech_names
    FROM $1
) WHERE external_id IS NOT NULL
