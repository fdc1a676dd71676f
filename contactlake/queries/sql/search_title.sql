FROM {{search_rows}} WHERE contains(title, 'finance')
