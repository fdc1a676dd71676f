FROM {{search_rows}} WHERE display_name LIKE '%c_ty of%or%'
