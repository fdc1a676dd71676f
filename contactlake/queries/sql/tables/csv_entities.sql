-- The delivered places, typed.
SELECT {{whole_number(cell['place_id'])}} AS place_id, cell['state_abbr'] AS state_abbr,
    {{decimal_number(cell['lat'])}} AS lat, {{decimal_number(cell['long'])}} AS long,
    {{whole_number(cell['pop_estimate_2022'])}} AS pop_estimate_2022, cell['place_fips'] AS place_fips,
    cell['sum_lev'] AS sum_lev, cell['url'] AS url, cell['lsadc'] AS lsadc, cell['display_name'] AS display_name,
    {{whole_number(cell['parent_id'])}} AS parent_id, cell['address'] AS address
FROM {{csv_rows}} WHERE dataset = 'entities'
