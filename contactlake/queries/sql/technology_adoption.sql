SELECT state AS state_abbr, technology, count(*) AS place_count, count(*) / state_size AS adoption_share,
    sum(contact_count)::BIGINT AS contact_count,
    (rank() OVER (PARTITION BY state ORDER BY count(*) DESC))::INT AS state_rank
FROM (SELECT *, count(*) OVER (PARTITION BY state) AS state_size FROM {{place_facts}})
JOIN {{technologies}} USING (place_id)
GROUP BY state, technology, state_size
