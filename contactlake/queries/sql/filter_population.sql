FROM {{search_rows}} WHERE pop_estimate_2022 > 10000
