-- The cleaned mappings with the delivered ids in place of the stored ones.
FROM {{clean_crm_mappings}} ANTI JOIN {{ingested_mappings}} USING (tenant, external_id)
UNION ALL
FROM {{ingested_mappings}} WHERE external_id IS NOT NULL
