-- Every cell of a table as text, labelled with the given table name.
SELECT $2 AS table_name, column_name, cell, true AS is_cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM $1) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
