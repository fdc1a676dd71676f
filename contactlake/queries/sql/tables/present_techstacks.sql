-- Technology rows with missing markers as null.
SELECT * REPLACE ({{present(name)}} AS name, {{present(type)}} AS type) FROM $1
