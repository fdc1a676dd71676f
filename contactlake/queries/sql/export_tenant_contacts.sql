FROM {{exports_of({{search_rows}})}}
