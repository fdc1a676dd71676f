WITH orphans AS (
    SELECT DISTINCT id, lower(split(emails, '@')[-1]) AS email_domain
    FROM {{clean_contacts}} ANTI JOIN entities USING (place_id)
    WHERE contains(emails, '@') AND email_domain <> ''
), hosts AS (
    SELECT place_id, regexp_split_to_array(regexp_replace(lower(url), '^(https?://)?(www\.)?', ''), '[/:?#]')[1] AS host
    FROM {{clean_entities}}
)
SELECT id, email_domain, count(DISTINCT place_id) AS candidates,
    if(candidates = 1, min(place_id), NULL) AS proposed_place_id
FROM orphans LEFT JOIN hosts ON host = email_domain
GROUP BY id, email_domain
