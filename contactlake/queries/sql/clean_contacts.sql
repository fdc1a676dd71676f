SELECT DISTINCT * FROM {{contact_values(contacts)}}
