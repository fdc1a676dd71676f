WITH shapes AS (
    SELECT dataset, file_id, count(*) AS records, max(len(fields)) AS width,
        list_transform(arg_min(fields, record_no), lambda name: lower(name)) AS header
    FROM {{csv_records}} GROUP BY dataset, file_id
)
SELECT dataset, file_id,
    CASE
        WHEN open_quote THEN 'open_quote'
        WHEN records IS NULL THEN 'empty'
        WHEN list_unique(header) < len(header) THEN 'repeated_column'
        WHEN width > len(header) THEN 'too_wide'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', records - 1, 0) AS row_count, if(status = 'ok', header, []) AS column_names
FROM {{csv_files}} LEFT JOIN shapes USING (dataset, file_id)
