FROM {{present_techstacks(techstacks)}} ORDER BY row_no LIMIT 5
