SELECT row_number() OVER (
    ORDER BY id NULLS FIRST, place_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, emails NULLS FIRST,
        phone NULLS FIRST, url NULLS FIRST, title NULLS FIRST, department NULLS FIRST, created_at NULLS FIRST
) AS listing_no, *
FROM {{clean_contacts}}
