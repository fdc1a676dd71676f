SELECT place_id, count(DISTINCT id) FILTER (NOT is_now) AS contacts_before,
    count(DISTINCT id) FILTER (is_now) AS contacts_now
FROM (
    SELECT id, place_id, false AS is_now FROM contacts
    UNION ALL SELECT id, place_id, true FROM {{merge_contact_changes}}
)
WHERE place_id IS NOT NULL GROUP BY place_id
