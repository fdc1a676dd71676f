SELECT DISTINCT * FROM {{contact_values({{csv_contacts}})}}
