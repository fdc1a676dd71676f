WITH RECURSIVE total AS (
    SELECT count(DISTINCT place_id) AS n FROM {{technologies}}
), used AS (
    SELECT place_id, technology, count(*) OVER (PARTITION BY technology) / n AS share FROM {{technologies}}, total
), subsets(place_id, members, chance) AS (
    SELECT place_id, [technology], share FROM used
    UNION ALL
    SELECT place_id, list_append(members, technology), chance * share
    FROM subsets JOIN used USING (place_id) WHERE technology > members[-1] AND len(members) < 4
)
SELECT members AS technologies, count(*) AS place_count, count(*) / n / max(chance) AS lift
FROM subsets, total WHERE len(members) > 1
GROUP BY members, n HAVING count(*) >= 3 AND count(*) * 200 >= n
