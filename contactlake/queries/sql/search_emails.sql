FROM {{search_rows}} WHERE contains(emails, 'bob')
