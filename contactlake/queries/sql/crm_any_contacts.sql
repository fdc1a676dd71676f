FROM {{search_rows}} WHERE coalesce(sfdc_id, hubspot_id) IS NOT NULL
