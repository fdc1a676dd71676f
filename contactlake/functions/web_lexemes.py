"""Lexeme extraction based on the documented token types of PostgreSQL's default text search parser.

Scraped text contains more than plain words. Unlike `lexemes`, this tokenizer drops markup and URL schemes, emits each
URL both whole and as host and path, and keeps file paths, versions and signed or scientific numbers intact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    flatten,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from contactlake.functions.lexemes import WORD_CHAR, stem_words
from contactlake.functions.stemmer import compound_lexeme_of

# PostgreSQL does not index tokens longer than this.
_MAX_TOKEN_BYTES = 2046

_MARKUP = "|".join(
    [
        r"<(script|style)\b[^<>]*+>(?s:.*?)(?:</\1\s*+>|\z)",
        r"<!--(?s:.*?)-->",
        r"""<(?:/?[a-z_:]|!d|\?x)(?:"[^"]*+"|'[^']*+'|[\w\s=#/:.&?%~-])*+>""",
        r"&(?:[a-z_:][\w:.-]*+|#\d++|#x[0-9a-f]++);",
    ]
)
_SCHEME = "[a-z]++://"
# Letters, digits and single separators. Matching one character per repetition avoids a stack overflow on long names.
_DOMAIN_LABELS = r"[a-z0-9](?:(?![._-][^a-z0-9])[a-z0-9._-])*"
_HOST = rf"{_DOMAIN_LABELS}\.[a-z]{{2,}}+(?![0-9])(?::\d++)?"
_URL_PATH = r"""/[!-~&&[^"<>\\^`{|}]]++"""
_EMAIL = rf"{_DOMAIN_LABELS}+@{_HOST}"
_SCIENTIFIC = r"[+-]?\d++(?:\.\d++)?e[+-]?\d++"
_VERSION = r"\d++(?:\.\d++){2,}+"
_DECIMAL = r"[+-]?\d++\.\d++(?!\.\d)"
_INTEGER = rf"[+-]\d++(?!\.\d)|\d++(?!{WORD_CHAR})"
_FILE_NAME = r"[a-z0-9_][a-z0-9_-]*+"
_PATH_SEGMENT = rf"(?:(?:/\.\.?(?=/))*+/[.~]?|\.){_FILE_NAME}"
_FILE_PATH = rf"(?:[a-z0-9]++|(?:\.\.?|~)?(?=/))(?:{_PATH_SEGMENT})++|~{_FILE_NAME}(?:{_PATH_SEGMENT})*+"
_WORD_PART = rf"\d*+\p{{L}}{WORD_CHAR}*+"
_WORD = rf"{_WORD_PART}(?:-{_WORD_PART})*+|{WORD_CHAR}++"

# Order matters: at each position, the first matching alternative determines the token type.
_TOKEN = "|".join(
    [
        _SCHEME,
        _SCIENTIFIC,
        _VERSION,
        _DECIMAL,
        _EMAIL,
        f"{_HOST}(?:{_URL_PATH})?",
        _FILE_PATH,
        _INTEGER,
        _WORD,
    ]
)


def web_lexemes(text: Column | str) -> Column:
    """Return the sorted, distinct lexemes of lowercase text that may contain URLs, paths, markup and numbers."""
    tokens = regexp_extract_all(regexp_replace(text, _MARKUP, " "), lit(_TOKEN), 0)
    words = F.filter(
        flatten(transform(tokens, _expand_token)),
        lambda word: octet_length(word) <= _MAX_TOKEN_BYTES,
    )
    return sort_array(array_distinct(stem_words(words, compound_lexeme_of)))


def _expand_token(token: Column) -> Column:
    """Expand a token into index terms. Schemes are dropped; URLs and hyphenated words also yield their parts."""
    host = substring_index(token, "/", 1)
    path = substr(token, length(host) + 1)
    return (
        when(token.endswith("://") & token.rlike(rf"\A{_SCHEME}\z"), array())
        .when(
            token.contains("/") & host.rlike(rf"\A{_HOST}\z"), array(token, host, path)
        )
        .when(
            token.contains("-") & token.rlike(rf"\A(?:{_WORD})\z"),
            array_append(split(token, "-"), token),
        )
        .otherwise(array(token))
    )
