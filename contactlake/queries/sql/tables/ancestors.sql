-- Each place with itself and every place that its parent links reach.
WITH RECURSIVE reached(member, place_id) AS (
    SELECT place_id, place_id FROM {{places}}
    UNION
    SELECT member, above.place_id
    FROM reached JOIN {{places}} here USING (place_id) JOIN {{places}} above ON above.place_id = here.parent_id
)
FROM reached
