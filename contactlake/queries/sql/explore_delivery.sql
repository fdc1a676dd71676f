WITH people AS (FROM {{present_contacts({{csv_contacts}})}})
SELECT 'rows' AS section, item, (SELECT count(*) FROM {{csv_rows}} WHERE dataset = item) AS amount
FROM unnest(['contacts', 'entities', 'techstacks']) AS datasets(item)
UNION ALL
SELECT 'missing', table_name || '.' || column_name, count(*)
FROM (
    FROM {{text_cells({{present_contacts({{csv_contacts}})}}, 'contacts')}}
    UNION ALL FROM {{text_cells({{present_entities({{csv_entities}})}}, 'entities')}}
    UNION ALL FROM {{text_cells({{present_techstacks({{csv_techstacks}})}}, 'techstacks')}}
) WHERE cell IS NULL AND column_name <> 'id' GROUP BY ALL
UNION ALL
(SELECT 'top_title', title, count(*) FROM people WHERE title IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL (
    SELECT 'top_domain', split(emails, '@')[-1], count(*)
    FROM people WHERE emails IS NOT NULL GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10
)
UNION ALL
SELECT 'technology', name, count(*) FROM {{present_techstacks({{csv_techstacks}})}} WHERE name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'histogram', bin_no::VARCHAR, row_count FROM {{histogram_of({{csv_entities}})}}
UNION ALL
SELECT 'merge', 'rows', count(*)
FROM people LEFT JOIN {{csv_entities}} e ON e.place_id IS NOT DISTINCT FROM people.place_id
