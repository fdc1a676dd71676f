SELECT (row_number() OVER (ORDER BY hit))::INT AS row_rank, count(*) OVER () AS total_matches, *
FROM {{search_title}} hit
QUALIFY row_rank <= 10
