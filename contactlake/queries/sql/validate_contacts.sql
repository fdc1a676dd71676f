WITH pieces AS (
    SELECT emails, unnest(regexp_split_to_array(emails, '[,;]')) AS piece FROM {{clean_contacts}}
), malformed AS (
    SELECT emails FROM (SELECT emails, {{trimmed(piece)}} AS address FROM pieces)
    WHERE NOT regexp_full_match(address, '[^@]+@[^@]+\.[^@]+') OR regexp_matches(address, '[\pZ\t-\r\x1c-\x1f\x85]')
)
SELECT *, list_filter([
    if(emails IN (FROM malformed), 'bad_email', NULL),
    if(created_at IS NULL, 'no_created_at', NULL),
    if(count(*) OVER (PARTITION BY id) > 1, 'repeated_id', NULL),
    if(place_id IN (SELECT place_id FROM entities), NULL, 'unknown_place')
], lambda rule: rule IS NOT NULL) AS problems
FROM {{clean_contacts}}
QUALIFY len(problems) > 0
