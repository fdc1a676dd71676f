SELECT min(row_no) AS row_no, place_id, name, type FROM {{techstack_values(techstacks)}} GROUP BY ALL
