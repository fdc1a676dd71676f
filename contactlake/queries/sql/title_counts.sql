SELECT title, count(*) AS row_count FROM {{present_contacts(contacts)}} WHERE title IS NOT NULL GROUP BY title
