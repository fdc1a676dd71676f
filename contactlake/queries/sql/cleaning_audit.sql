WITH classified AS (
    SELECT table_name, column_name, CASE
        WHEN is_cell IS NULL THEN 'no rows'
        WHEN cell IS NULL THEN 'null'
        WHEN {{present(cell)}} IS NULL THEN 'marker'
        WHEN column_name = 'created_at' AND {{instant(cell)}} IS NULL THEN 'unparsed'
        WHEN {{trimmed(cell)}} = '' THEN 'blank'
        WHEN {{trimmed(cell)}} <> cell THEN 'trimmed'
        ELSE 'intact'
    END AS outcome
    FROM (
        FROM {{text_cells(contacts, 'contacts')}}
        UNION ALL FROM {{text_cells(entities, 'entities')}}
        UNION ALL FROM {{text_cells(techstacks, 'techstacks')}}
        UNION ALL FROM {{text_cells(customera, 'customera')}}
        UNION ALL FROM {{text_cells(customerb, 'customerb')}}
    ) RIGHT JOIN {{declared_columns}} USING (table_name, column_name)
    WHERE data_type = 'string'
)
SELECT table_name, column_name,
    count(*) FILTER (outcome = 'null') AS null_values, count(*) FILTER (outcome = 'marker') AS marker_values,
    count(*) FILTER (outcome = 'unparsed') AS unparsed_values, count(*) FILTER (outcome = 'blank') AS blank_values,
    count(*) FILTER (outcome = 'trimmed') AS trimmed_values, count(*) FILTER (outcome = 'intact') AS intact_values
FROM classified GROUP BY ALL
