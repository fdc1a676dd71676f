-- The text without padding.
regexp_replace($1, {{padding}}, '', 'g')
