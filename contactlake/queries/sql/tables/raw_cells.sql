-- The cells of the raw contacts, places and technologies, with missing markers as null.
SELECT * FROM (
    FROM {{text_cells({{present_contacts(contacts)}}, 'contacts')}}
    UNION ALL FROM {{text_cells({{present_entities(entities)}}, 'entities')}}
    UNION ALL FROM {{text_cells({{present_techstacks(techstacks)}}, 'techstacks')}}
) RIGHT JOIN {{declared_columns}} USING (table_name, column_name)
WHERE table_name IN ('contacts', 'entities', 'techstacks')
