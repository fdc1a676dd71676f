-- The instant that a raw creation time stands for.
list_transform([regexp_replace(regexp_replace($1, '\([^)]*\)', '', 'g'), {{padding}}, '', 'g')], lambda bare: CASE
    WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?')
        THEN timezone('UTC', TRY_CAST(bare AS TIMESTAMP))
    WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN TRY_CAST(bare AS TIMESTAMPTZ)
    WHEN regexp_full_match(bare, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d{4} \d\d:\d\d:\d\d GMT[+-]\d{4}')
        THEN try_strptime(bare[5:], '%b %d %Y %H:%M:%S GMT%z')
END)[1]
