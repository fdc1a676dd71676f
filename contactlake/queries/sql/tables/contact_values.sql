-- Contacts or their changes with cleaned values.
SELECT * REPLACE (
    {{trimmed(first_name)}} AS first_name, {{trimmed(last_name)}} AS last_name, {{trimmed(emails)}} AS emails,
    {{trimmed(phone)}} AS phone, {{trimmed(url)}} AS url, {{trimmed(title)}} AS title,
    {{trimmed(department)}} AS department, {{instant(created_at)}} AS created_at
) FROM {{present_contacts($1)}}
