-- The columns of the five base tables, less row_no.
WITH listed(table_name, names) AS (VALUES
    ('contacts', split('id place_id first_name last_name emails phone url title department created_at', ' ')),
    ('entities', split(
        'place_id state_abbr lat long pop_estimate_2022 place_fips '
        || 'sum_lev url lsadc display_name parent_id address', ' '
    )),
    ('techstacks', ['place_id', 'name', 'type']),
    ('customera', ['sfdc_id', 'place_id']),
    ('customerb', ['hubspot_id', 'place_id'])
)
SELECT *, CASE
    WHEN column_name IN ('id', 'place_id', 'parent_id', 'pop_estimate_2022') THEN 'bigint'
    WHEN column_name IN ('lat', 'long') THEN 'double'
    ELSE 'string'
END AS data_type
FROM (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal,
        len(names)::INT AS column_count
    FROM listed
)
