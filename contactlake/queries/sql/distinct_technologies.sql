SELECT DISTINCT name FROM {{present_techstacks(techstacks)}}
