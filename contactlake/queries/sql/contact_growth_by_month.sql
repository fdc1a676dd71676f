SELECT state AS state_abbr, month_start, count(*) AS new_contacts,
    (sum(count(*)) OVER (PARTITION BY state ORDER BY month_start))::BIGINT AS total_contacts
FROM (
    SELECT state, id, date_trunc('month', timezone('UTC', min(created_at)))::DATE AS month_start
    FROM {{clean_contacts}} JOIN {{place_facts}} USING (place_id) WHERE created_at IS NOT NULL GROUP BY state, id
)
GROUP BY state, month_start
