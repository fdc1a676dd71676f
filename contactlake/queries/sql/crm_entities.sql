SELECT tenant, place_id, display_name, state_abbr, pop_estimate_2022, list_sort(list(external_id)) AS external_ids,
    contact_count
FROM {{place_facts}} JOIN {{clean_crm_mappings}} USING (place_id)
WHERE external_id IS NOT NULL GROUP BY ALL
