-- The English Snowball stem of each all-letter word in a table of words, one step of the algorithm at a time.
WITH marked AS (
    SELECT DISTINCT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS w
    FROM $1 WHERE regexp_full_match(word, '\pL{3,}')
), regions AS (
    SELECT word, w,
        len(regexp_extract(w, '^(gener|commun|arsen|[^aeiouy]*[aeiouy]*.?)')) AS p1,
        p1 + len(regexp_extract(w[p1 + 1:], '^[^aeiouy]*[aeiouy]*.?')) AS p2
    FROM marked
), step_1a AS (
    SELECT word, p1, p2, CASE
        WHEN w LIKE '%sses' OR regexp_matches(w, '..ie[ds]$') THEN w[:-3]
        WHEN regexp_matches(w, 'ie[ds]$|[aeiouy].*[^us]s$') THEN w[:-2]
        ELSE w
    END AS singular, regexp_replace(singular, '(ed|ing)(ly)?$', '') AS cut
    FROM regions
), step_1b AS (
    SELECT word, singular, p1, p2, CASE
        WHEN regexp_matches(singular, 'eed(ly)?$') THEN if(len(cut) > p1, cut || 'e', singular)
        WHEN cut = singular OR NOT regexp_matches(cut, '[aeiouy]') THEN singular
        WHEN cut[-2:] IN ('at', 'bl', 'iz') THEN cut || 'e'
        WHEN cut[-2:] IN ('bb', 'dd', 'ff', 'gg', 'mm', 'nn', 'pp', 'rr', 'tt') THEN cut[:-2]
        WHEN len(cut) = p1 AND regexp_matches(cut, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$')
            THEN cut || 'e'
        ELSE cut
    END AS w1
    FROM step_1a
), step_2 AS (
    SELECT *, regexp_replace(w1, '(.[^aeiouy])[yY]$', '\1i') AS w1c,
        MAP {
            'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'abli': 'able', 'entli': 'ent', 'izer': 'ize',
            'ization': 'ize', 'ational': 'ate', 'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'aliti': 'al',
            'alli': 'al', 'fulness': 'ful', 'ousli': 'ous', 'ousness': 'ous', 'iveness': 'ive', 'iviti': 'ive',
            'biliti': 'ble', 'bli': 'ble', 'ogi': 'og', 'fulli': 'ful', 'lessli': 'less', 'li': ''
        } AS rules2,
        regexp_extract(w1c, '(' || array_to_string(map_keys(rules2), '|') || ')$') AS s2,
        left(w1c, len(w1c) - len(s2)) AS b2,
        if(
            s2 <> '' AND len(b2) >= p1 AND (s2 <> 'ogi' OR b2 LIKE '%l')
                AND (s2 <> 'li' OR regexp_matches(b2, '[cdeghkmnrt]$')),
            b2 || rules2[s2], w1c
        ) AS w2
    FROM step_1b
), step_3 AS (
    SELECT *,
        MAP {
            'tional': 'tion', 'ational': 'ate', 'alize': 'al', 'icate': 'ic', 'iciti': 'ic', 'ical': 'ic',
            'ful': '', 'ness': '', 'ative': ''
        } AS rules3,
        regexp_extract(w2, '(' || array_to_string(map_keys(rules3), '|') || ')$') AS s3,
        left(w2, len(w2) - len(s3)) AS b3,
        if(s3 <> '' AND len(b3) >= if(s3 = 'ative', p2, p1), b3 || rules3[s3], w2) AS w3
    FROM step_2
), step_4 AS (
    SELECT *,
        regexp_replace(w3, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize|ion)$', '') AS b4,
        if(len(b4) >= p2 AND NOT regexp_matches(w3, '[^st]ion$'), b4, w3) AS w4
    FROM step_3
)
SELECT word, CASE
    WHEN word IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN word
    WHEN singular IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed', 'succeed') THEN singular
    ELSE coalesce(
        MAP {
            'skis': 'ski', 'skies': 'sky', 'dying': 'die', 'lying': 'lie', 'tying': 'tie', 'idly': 'idl',
            'gently': 'gentl', 'ugly': 'ugli', 'early': 'earli', 'only': 'onli', 'singly': 'singl'
        }[word],
        replace(if(
            (len(w4) > p2 AND regexp_matches(w4, '(e|ll)$')) OR (len(w4) > p1 AND w4 LIKE '%e'
                AND NOT regexp_matches(w4, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])e$')),
            w4[:-2], w4
        ), 'Y', 'y')
    )
END AS stem
FROM step_4
