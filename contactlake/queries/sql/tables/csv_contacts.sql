-- The delivered contacts, typed and, unless ids were delivered, numbered.
SELECT
    if(
        EXISTS (FROM {{csv_load_report}} WHERE dataset = 'contacts' AND list_contains(column_names, 'id')),
        {{whole_number(cell['id'])}}, row_number() OVER (ORDER BY file_id, record_no)
    ) AS id,
    {{whole_number(cell['place_id'])}} AS place_id, cell['first_name'] AS first_name, cell['last_name'] AS last_name,
    cell['emails'] AS emails, cell['phone'] AS phone, cell['url'] AS url, cell['title'] AS title,
    cell['department'] AS department, cell['created_at'] AS created_at
FROM {{csv_rows}} WHERE dataset = 'contacts'
