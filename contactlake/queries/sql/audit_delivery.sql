WITH expected(dataset, stored_rows) AS (
    SELECT 'contacts', count(*) FROM {{ingest_contacts_csv}}
    UNION ALL SELECT 'entities', count(*) FROM {{ingest_entities_csv}}
    UNION ALL SELECT 'techstacks', count(*) FROM {{ingested_techstacks}}
    UNION ALL SELECT 'customera', count(*) FROM {{ingested_mappings}} WHERE tenant = 'a'
    UNION ALL SELECT 'customerb', count(*) FROM {{ingested_mappings}} WHERE tenant = 'b'
    UNION ALL SELECT 'crm_accounts', NULL
), delivered AS (
    SELECT dataset, count(*) AS files, list(file_id ORDER BY file_id) FILTER (status <> 'ok') AS unreadable,
        sum(row_count)::BIGINT AS records
    FROM {{csv_load_report}} GROUP BY dataset
)
SELECT dataset,
    CASE
        WHEN expected.dataset IS NULL THEN 'unexpected'
        WHEN files IS NULL THEN 'absent'
        WHEN len(unreadable) = files THEN 'unreadable'
        WHEN records = 0 THEN 'empty'
        WHEN len(unreadable) > 0 THEN 'partial'
        ELSE 'complete'
    END AS status,
    coalesce(files, 0) AS file_count, coalesce(unreadable, []) AS unreadable_files, coalesce(records, 0) AS record_count,
    stored_rows, dataset IN ('contacts', 'entities') AND stored_rows = 0 AS blocks_search
FROM expected FULL JOIN delivered USING (dataset)
