-- The words, less stop words, of each distinct lower-cased text in a table of texts.
WITH tokens AS (
    SELECT text, unnest(regexp_extract_all(text, '[\pL\pM\p{Nd}]+([.@_-][\pL\pM\p{Nd}]+)*')) AS token
    FROM (SELECT DISTINCT text FROM $1)
), pieces AS (
    SELECT text, unnest(
        if(regexp_matches(token, '[.@]'), [token], split(token, '_') || regexp_split_to_array(token, '[_-]'))
    )
    FROM tokens
)
FROM pieces AS found(text, word)
WHERE word NOT IN (SELECT unnest(regexp_extract_all('
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
    it its itself they them their theirs themselves what which who whom this that these those am is are was were be
    been being have has had having do does did doing a an the and but if or because as until while of at by for with
    about against between into through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some such no nor not only
    own same so than too very s t can will just don should now
', '\w+')))
