-- Search rows with the text that full-text search covers.
SELECT *, concat(emails, ' ', title, ' ', tech_names) AS text FROM $1
