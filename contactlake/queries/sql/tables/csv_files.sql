-- Each delivered file as one text, without its byte-order mark.
SELECT dataset, file_id,
    regexp_replace(string_agg(line_text || chr(10), '' ORDER BY line_id), '^\x{feff}', '') AS content,
    NOT regexp_full_match(content, '((("([^"]|"")*")?([^",\n][^,\n]*)?)[,\n])*') AS open_quote
FROM csv_lines GROUP BY dataset, file_id
