-- The text without padding, or null if it is a missing marker.
regexp_replace({{present($1)}}, {{padding}}, '', 'g')
