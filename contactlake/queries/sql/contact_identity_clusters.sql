WITH RECURSIVE people AS (
    SELECT id, place_id, nullif(lower(COLUMNS(['first_name', 'last_name', 'emails'])), '') AS "\0"
    FROM {{clean_contacts}}
), links(id, other) AS (
    SELECT a.id, b.id FROM people a JOIN people b USING (place_id, first_name, last_name)
    UNION SELECT a.id, b.id FROM people a JOIN people b USING (place_id, first_name, emails)
    UNION SELECT a.id, b.id FROM people a JOIN people b USING (place_id, last_name, emails)
), reached(id, member) AS (
    SELECT id, id FROM people
    UNION SELECT reached.id, other FROM reached JOIN links ON links.id = member
)
SELECT id, min(member) AS person_id, count(*) AS cluster_size FROM reached GROUP BY id
