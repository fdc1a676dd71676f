WITH filled AS (
    SELECT id, place_id, created_at, nullif(COLUMNS(* EXCLUDE (id, place_id, url, created_at)), '') AS "\0"
    FROM {{clean_contacts}}
)
SELECT min(id) AS id, list_sort(list(DISTINCT id)) AS member_ids, {{newest(place_id)}} AS place_id,
    {{newest(first_name)}} AS first_name, {{newest(last_name)}} AS last_name, {{newest(emails)}} AS emails,
    {{newest(phone)}} AS phone, {{newest(title)}} AS title, {{newest(department)}} AS department
FROM (
    SELECT *, if(
        place_id || emails || last_name IS NULL, [id::VARCHAR], [place_id::VARCHAR, lower(emails), lower(last_name)]
    ) AS person
    FROM filled
)
GROUP BY person
