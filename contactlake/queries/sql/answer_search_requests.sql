FROM {{answers_over({{build_search_table}})}}
