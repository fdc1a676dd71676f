-- Places or their changes with cleaned values.
SELECT * REPLACE (
    {{trimmed(state_abbr)}} AS state_abbr, {{trimmed(place_fips)}} AS place_fips, {{trimmed(sum_lev)}} AS sum_lev,
    {{trimmed(url)}} AS url, {{trimmed(lsadc)}} AS lsadc, {{trimmed(display_name)}} AS display_name,
    {{trimmed(address)}} AS address
) FROM {{present_entities($1)}}
