-- Technology rows or their changes with cleaned values.
SELECT * REPLACE ({{cleaned(name)}} AS name, {{cleaned(type)}} AS type) FROM $1
