SELECT member AS place_id, max(root.place_id) AS root_id, if(root_id IS NULL, NULL, count(*) - 1)::INT AS depth,
    root_id IS NULL AS cyclic
FROM {{ancestors}}
LEFT JOIN (FROM {{places}} here ANTI JOIN {{places}} above ON above.place_id = here.parent_id) root USING (place_id)
GROUP BY member
