SELECT place_id, display_name, contact_count, coalesce(with_email, 0) AS with_email, newest_created_at, tech_list,
    coalesce(tech_names, '') AS tech_names
FROM {{place_facts}}
LEFT JOIN (
    SELECT place_id, count(DISTINCT id) FILTER (emails <> '') AS with_email, max(created_at) AS newest_created_at
    FROM {{clean_contacts}} GROUP BY place_id
) USING (place_id)
LEFT JOIN (
    SELECT place_id, list(name ORDER BY row_no) AS tech_list,
        string_agg(lower(name), ' ' ORDER BY lower(name)) AS tech_names
    FROM {{clean_techstacks}} GROUP BY place_id
) USING (place_id)
