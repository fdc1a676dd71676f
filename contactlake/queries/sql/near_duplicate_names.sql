WITH named AS (
    SELECT place_id, lower(first_name || ' ' || last_name) AS name, min(id) AS id
    FROM {{clean_contacts}} WHERE first_name <> '' AND last_name <> '' GROUP BY ALL
), pairs AS (
    SELECT a.place_id, a.name AS name_a, b.name AS name_b, a.id AS id_a, b.id AS id_b
    FROM named a JOIN named b ON a.place_id = b.place_id AND a.name < b.name
    WHERE abs(len(a.name) - len(b.name)) <= 1 AND (a.name[1] = b.name[1] OR a.name[-1] = b.name[-1])
)
-- DuckDB's levenshtein counts bytes, so the edit is looked for position by position.
FROM pairs WHERE list_bool_or(list_transform(
    range(greatest(len(name_a), len(name_b))),
    lambda kept: left(name_a, kept) = left(name_b, kept) AND (
        name_a[kept + 2:] IN (name_b[kept + 1:], name_b[kept + 2:]) OR name_a[kept + 1:] = name_b[kept + 2:]
    )
))
