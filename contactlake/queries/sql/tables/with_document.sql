-- A table with the lexemes of its text column.
SELECT source.*, coalesce(document, []) AS document
FROM $1 source
LEFT JOIN (
    SELECT text, list_sort(list(DISTINCT coalesce(stem, word))) AS document
    FROM {{words($1)}} LEFT JOIN {{stems({{words($1)}})}} USING (word)
    GROUP BY text
) USING (text)
