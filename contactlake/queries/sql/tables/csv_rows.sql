-- The records after the header of each readable file, as a map from column name to field.
SELECT dataset, file_id, record_no, MAP(column_names, list_resize(fields, len(column_names))) AS cell
FROM {{csv_records}} JOIN {{csv_load_report}} USING (dataset, file_id)
WHERE status = 'ok' AND record_no > 1
