WITH listed AS (
    SELECT dataset, file_id, unnest(column_names) AS column_name, generate_subscripts(column_names, 1)::INT AS ordinal
    FROM {{csv_load_report}}
), cells AS (
    SELECT listed.*, {{cleaned(cell[column_name])}} AS field FROM listed LEFT JOIN {{csv_rows}} USING (dataset, file_id)
)
SELECT dataset, file_id, column_name, ordinal, count(field) AS non_null, CASE non_null
    WHEN 0 THEN 'string'
    WHEN count({{whole_number(field)}}) FILTER (field NOT LIKE '%.%') THEN 'bigint'
    WHEN count({{decimal_number(field)}}) THEN 'double'
    WHEN count(*) FILTER (lower(field) IN ('true', 'false')) THEN 'boolean'
    ELSE 'string'
END AS inferred_type
FROM cells GROUP BY dataset, file_id, column_name, ordinal
