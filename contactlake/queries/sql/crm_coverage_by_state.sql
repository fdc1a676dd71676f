SELECT state AS state_abbr, count(*) AS place_count, count(*) FILTER (a AND NOT b) AS only_a,
    count(*) FILTER (b AND NOT a) AS only_b, count(*) FILTER (a AND b) AS both_tenants,
    count(*) FILTER (NOT a AND NOT b) AS neither_tenant,
    coalesce(sum(pop_estimate_2022) FILTER (NOT a AND NOT b), 0)::BIGINT AS uncovered_population
FROM (SELECT *, list_contains(tenants, 'a') AS a, list_contains(tenants, 'b') AS b FROM {{place_facts}})
GROUP BY state
