FROM {{search_rows}} WHERE sfdc_id IS NOT NULL
