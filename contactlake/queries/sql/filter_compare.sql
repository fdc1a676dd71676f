SELECT label, count(tech_names) AS matches, count(DISTINCT contact_id) AS contact_count
FROM unnest([
    'equal', 'not_equal', 'in_list', 'pattern', 'pattern_any_case', 'is_null', 'not_null', 'negative', 'two_columns'
]) AS labels(label)
LEFT JOIN {{search_rows}} ON CASE label
    WHEN 'equal' THEN pop_estimate_2022 = 10000
    WHEN 'not_equal' THEN title <> 'mayor'
    WHEN 'in_list' THEN title IN ('mayor', 'trustee', 'city clerk')
    WHEN 'pattern' THEN hubspot_id LIKE '%Q%'
    WHEN 'pattern_any_case' THEN hubspot_id ILIKE '%Q%'
    WHEN 'is_null' THEN emails IS NULL
    WHEN 'not_null' THEN lat IS NOT NULL
    WHEN 'negative' THEN long < -100.25
    WHEN 'two_columns' THEN lat < long
END
GROUP BY label
