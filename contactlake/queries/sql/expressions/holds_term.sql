-- Whether a text holds a search term, whatever the case.
lower($1) LIKE '%' || lower({{trimmed($2)}}) || '%' ESCAPE '\'
