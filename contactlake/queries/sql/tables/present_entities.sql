-- Places with missing markers as null.
SELECT * REPLACE (
    {{present(state_abbr)}} AS state_abbr, {{present_number(lat)}} AS lat, {{present_number(long)}} AS long,
    {{present(place_fips)}} AS place_fips, {{present(sum_lev)}} AS sum_lev, {{present(url)}} AS url,
    {{present(lsadc)}} AS lsadc, {{present(display_name)}} AS display_name, {{present(address)}} AS address
) FROM $1
