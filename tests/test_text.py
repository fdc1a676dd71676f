"""Tests for search pattern matching, stemming and lexeme extraction."""

import random
import re

import pytest
from pyspark.sql.functions import array, col, lit, transform

from contactlake.functions.lexemes import lexemes, tokenize_query
from contactlake.functions.patterns import (
    compile_term,
    escape,
    matches_term,
    matches_pattern,
)
from contactlake.functions.stemmer import STOP_WORDS, stem
from contactlake.functions.web_lexemes import web_lexemes
from contactlake.sources.tables import create_inline_table
from tests.support import rows

# word:stem pairs from the stemming algorithm's published examples and exception list.
STEMS = """
    consign:consign consigned:consign consignment:consign consistency:consist consistently:consist consolation:consol
    consolatory:consolatori consolingly:consol conspicuously:conspicu conspiracy:conspiraci conspirators:conspir
    constable:constabl constancy:constanc knackeries:knackeri knavish:knavish kneeling:kneel knightly:knight
    knitting:knit knives:knive caresses:caress ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi agreed:agre feed:feed
    luxuriated:luxuri hopping:hop hoping:hope cry:cri by:by say:say generously:generous generate:generat
    communism:communism arsenal:arsenal skies:sky dying:die news:news innings:inning succeeded:succeed
    analogies:analog yelling:yell controlling:control relational:relat hopefulness:hope formative:format
""".split()


def analyze_texts(spark, analyzer, texts) -> dict:
    return dict(
        rows(
            create_inline_table(spark, zip(texts), "text string").select(
                "text", analyzer("text")
            )
        )
    )


@pytest.mark.parametrize(("word", "expected"), [pair.split(":") for pair in STEMS])
def test_stem(word, expected):
    assert stem(word) == expected


def test_stop_word_count():
    assert len(STOP_WORDS) == 127


def test_documents_and_queries_produce_same_lexemes(spark):
    expected = {
        "directors of land-use": ["director", "land", "land-use", "use"],
        "bob.ray@x.example, bob's": ["bob", "bob.ray@x.example"],
        "it_help-desks a--b": ["b", "desk", "help", "help-desks"],
        "officer-in-charge. 2.0 2nds": [
            "2.0",
            "2nds",
            "charg",
            "offic",
            "officer-in-charge",
        ],
        "cafés cafe\N{COMBINING ACUTE ACCENT}s 財務担当": [
            "cafe\N{COMBINING ACUTE ACCENT}s",
            "café",
            "財務担当",
        ],
        "the of": [],
        "": [],
    }
    assert analyze_texts(spark, lexemes, expected) == expected
    assert [
        tokenize_query(spark, text) for text in [*map(str.upper, expected), None]
    ] == [*expected.values(), []]


def test_long_text_is_tokenized_without_truncation(spark):
    text = "-".join(["word"] * 20_000) + " endings"
    assert analyze_texts(spark, lexemes, [text])[text] == [
        "end",
        "word",
        text.split()[0],
    ]


def test_web_lexemes_keep_urls_paths_and_numbers_and_drop_markup(spark):
    expected = {
        "http://example.com/stuff/index.html": [
            "/stuff/index.html",
            "example.com",
            "example.com/stuff/index.html",
        ],
        "www.example.com:8080 foo@example.com": [
            "foo@example.com",
            "www.example.com:8080",
        ],
        "/usr/local/foo.txt readme.c and/or ../up": [
            "../up",
            "/usr/local/foo.txt",
            "and/or",
            "readme.c",
        ],
        "-1.234e56 -1.234 -1234 +5 1234 8.3.0": [
            "+5",
            "-1.234",
            "-1.234e56",
            "-1234",
            "1234",
            "8.3.0",
        ],
        "555-0101 readline-4.2. qwe@efd.r": [
            "-0101",
            "-4.2",
            "555",
            "efd.r",
            "qwe",
            "readlin",
        ],
        '<a href="x.html">fat&amp;rats</a> <!-- cats --><script>dogs</script>': [
            "fat",
            "rat",
        ],
        "foo-bar-beta1 it_support": ["bar", "beta1", "foo", "foo-bar-beta1", "support"],
        "lógico-matemática x < y": [
            "lógico",
            "lógico-matemática",
            "matemática",
            "x",
            "y",
        ],
        "land-use help-desks": ["desk", "help", "help-desk", "land", "land-us", "use"],
        f"{'a.' * 400}b@{'c.' * 400}example": [f"{'a.' * 400}b@{'c.' * 400}example"],
        f"{'x' * 2046} {'y' * 2047} {'a.' * 20_000}example end": ["end", "x" * 2046],
    }
    assert analyze_texts(spark, web_lexemes, expected) == expected


def test_matches_pattern_agrees_with_reference_regex(spark):
    rng = random.Random(0)
    regex_by_symbol = {
        "%": ".*",
        "_": ".",
        **{f"\\{c}": re.escape(c) for c in "%_\\a"},
        **{c: re.escape(c) for c in "ab.😀\n"},
    }
    texts = sorted(
        {"".join(rng.choices("aab%_\\.😀\n", k=rng.randrange(6))) for _ in range(400)}
    )
    base_patterns = [
        rng.choices(list(regex_by_symbol), k=rng.randrange(4)) for _ in range(40)
    ]
    patterns = [*base_patterns, *(["%", *base, "%"] for base in base_patterns)]
    match_flags = array(
        *(matches_pattern(col("text"), "".join(pattern)) for pattern in patterns)
    )
    regexes = [
        re.compile("".join(map(regex_by_symbol.get, pattern)), re.DOTALL)
        for pattern in patterns
    ]
    expected = [
        (text, [bool(regex.fullmatch(text)) for regex in regexes]) for text in texts
    ]
    assert (
        rows(
            create_inline_table(spark, zip(texts), "text string").select(
                "text", match_flags
            )
        )
        == expected
    )


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    df = create_inline_table(spark, [("a" * 5000,)], "text string")
    assert df.filter(matches_pattern(col("text"), "%a" * 30 + "%b%")).isEmpty()


def test_term_column_matching_agrees_with_literal_patterns(spark):
    rng = random.Random(1)
    samples = [
        "".join(rng.choices("aae%_\\.😀\n", k=rng.randrange(5))) for _ in range(380)
    ]
    texts = sorted(set(samples[:300]))
    terms = samples[300:]
    df = create_inline_table(spark, zip(texts), "text string")
    literal_matches = array(
        *(matches_pattern(col("text"), f"%{term}%") for term in terms)
    )
    column_matches = transform(
        lit(terms), lambda term: matches_term(col("text"), compile_term(term))
    )
    assert rows(df.select("text", column_matches)) == rows(
        df.select("text", literal_matches)
    )


def test_compile_term_splits_literals_on_unescaped_wildcards(spark):
    literal_runs = [
        compile_term(lit(term))["runs"]
        for term in ("c_ty of%50\\%", escape("a%b_c\\d"))
    ]
    assert rows(spark.range(1).select(*literal_runs)) == [
        (["c", "ty of", "50%"], ["a%b_c\\d"])
    ]
