-- The delivered mappings, cleaned.
SELECT 'a' AS tenant, {{cleaned(cell['sfdc_id'])}} AS external_id, {{whole_number(cell['place_id'])}} AS place_id
FROM {{csv_rows}} WHERE dataset = 'customera'
UNION
SELECT 'b', {{cleaned(cell['hubspot_id'])}}, {{whole_number(cell['place_id'])}}
FROM {{csv_rows}} WHERE dataset = 'customerb'
