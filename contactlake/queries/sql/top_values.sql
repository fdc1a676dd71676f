SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell))::INT AS value_rank,
    cell AS column_value, count(*) AS row_count
FROM {{raw_cells}} WHERE column_name IN ('title', 'display_name') AND cell IS NOT NULL
GROUP BY column_name, cell
QUALIFY value_rank <= 10
