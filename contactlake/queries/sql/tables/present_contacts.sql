-- Contacts with missing markers as null.
SELECT * REPLACE (
    {{present(first_name)}} AS first_name, {{present(last_name)}} AS last_name, {{present(emails)}} AS emails,
    {{present(phone)}} AS phone, {{present(url)}} AS url, {{present(title)}} AS title,
    {{present(department)}} AS department, {{present(created_at)}} AS created_at
) FROM $1
