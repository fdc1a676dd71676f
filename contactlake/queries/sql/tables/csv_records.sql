-- The records of the files that end outside quotes, numbered from the header on.
WITH records AS (
    SELECT dataset, file_id, unnest(found) AS record, generate_subscripts(found, 1) AS record_no
    FROM (
        SELECT *, list_filter(
            regexp_extract_all(content, '(("([^"]|"")*")?([^",\n][^,\n]*)?,)*("([^"]|"")*")?([^",\n][^,\n]*)?\n'),
            lambda line: NOT regexp_full_match(line, '\r?\n')
        ) AS found
        FROM {{csv_files}} WHERE NOT open_quote
    )
)
SELECT dataset, file_id, record_no, list_transform(
    regexp_extract_all(',' || regexp_replace(record, '\r?\n$', ''), ',(("([^"]|"")*")?[^,]*)', 1),
    lambda field: replace(regexp_extract(field, '^"(([^"]|"")*)"', 1), '""', '"')
        || regexp_replace(field, '^"([^"]|"")*"', '')
) AS fields
FROM records
