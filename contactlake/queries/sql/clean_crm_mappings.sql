SELECT 'a' AS tenant, {{cleaned(sfdc_id)}} AS external_id, place_id FROM customera
UNION
SELECT 'b', {{cleaned(hubspot_id)}}, place_id FROM customerb
