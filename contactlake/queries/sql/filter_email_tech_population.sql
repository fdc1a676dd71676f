FROM {{search_rows}} WHERE contains(emails, 'bob') AND contains(tech_names, 'accela') AND pop_estimate_2022 > 10000
