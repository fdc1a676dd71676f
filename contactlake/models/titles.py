"""Normalize free-text job titles into canonical roles.

A role is the set of word stems that remains after removing parentheticals, seniority qualifiers and stop words and
mapping every word to its full form. Full forms are learned from the titles themselves:

- a typo is a word at edit distance one from a much more frequent word;
- an abbreviation is a truncated or contracted word, such as `treas` or `clk`, that mostly occurs in the same contexts
  as the longer, more frequent word;
- an acronym is a word that yields a more frequent title when replaced by words with matching initials.

Translations cannot be inferred from the titles, so the caller supplies them.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    left,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    xxhash64,
)

from contactlake.functions.lexemes import stem_words
from contactlake.operators.grouping import stable_max_by, count_distinct
from contactlake.operators.joins import join_lookup, union_all
from contactlake.operators.ordering import top_per_group
from contactlake.operators.typos import find_one_edit_pairs
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import create_inline_table

# Words that stemming would merge into the wrong role, plus "to", which separates "assistant to X" from "assistant X".
_DISAMBIGUATION_MAP = {
    "administrative": "clerical",
    "financial": "finance",
    "parking": "vehicle parking",
    "to": "aide",
}
# Qualifiers that describe employment terms, seniority or location rather than the role itself.
_QUALIFIERS = (
    r"\([^)]*\)|\b(?:ward|district|precinct) \d+|\b(?:part|full)[- ]time\b"
    r"|\b(?:acting|interim|senior|sr|junior|jr|i|ii|iii|iv)\b"
)
_MIN_TYPO_LENGTH = 4
_MIN_FREQUENCY_RATIO = 20
_MAX_ABBREVIATION_PREFIX_LENGTH = 5
_ACRONYM_LENGTHS = [2, 3, 4]


def canonicalize_titles(
    contacts: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """Return each lowercased `title` with its `contact_count`, its `role_key` and the role's most common title.

    `translations` maps each foreign `word` to its English `meaning` and takes precedence over learned mappings.
    """
    lowercased = contacts.filter("title != ''").select(
        "id", lower("title").alias("title")
    )
    cleaned_title = regexp_replace(
        _strip_accents(col("title")), f"(?U){_QUALIFIERS}", " "
    )
    title_counts = count_distinct(lowercased, ["title"], "id", "contact_count")
    tokens = regexp_extract_all(cleaned_title, lit(r"[\p{L}\p{M}]++"), 0)
    titles = materialize(title_counts.withColumn("words", tokens), "titles")

    words = titles.select(
        "title", "contact_count", explode_outer("words").alias("word")
    )
    for mapping in _build_word_mappings(titles, translations):
        mapped_word = explode_outer(split(coalesce("meaning", "word"), " ")).alias(
            "word"
        )
        words = join_lookup(words, mapping, "word", "left").select(
            "title", "contact_count", mapped_word
        )
    word_sets = words.groupBy("title", "contact_count").agg(
        collect_set("word").alias("words")
    )
    role_key = array_join(sort_array(array_distinct(stem_words(col("words")))), " ")
    title_roles = word_sets.select("title", "contact_count", role_key.alias("role_key"))
    # A title that contains only qualifiers has an empty key, so use the title itself as its role key.
    title_roles = materialize(title_roles, "roles").withColumn(
        "role_key", expr("IF(role_key = '', title, role_key)")
    )

    top_titles = top_per_group(
        title_roles,
        ["role_key"],
        [desc("contact_count"), F.length("title"), "title"],
        1,
    )
    canonical_titles = top_titles.select(
        "role_key", col("title").alias("canonical_title")
    )
    return join_lookup(title_roles, canonical_titles, "role_key").select(
        "title", "canonical_title", "role_key", "contact_count"
    )


def _build_word_mappings(
    titles: DataFrame, translations: DataFrame | None
) -> list[DataFrame]:
    """Build the `word` to `meaning` lookup tables to apply in order: typo corrections, expansions, disambiguations."""
    phrases = materialize(
        titles.groupBy("words").agg(F.sum("contact_count").alias("uses")), "phrases"
    )
    corrections = materialize(_find_typo_corrections(phrases), "corrections")
    sources = [
        _find_acronyms(phrases),
        _find_abbreviations(phrases, corrections.select("word")),
    ]
    if translations is not None:
        normalized_translations = translations.select(
            _strip_accents(lower("word")), lower("meaning")
        )
        sources.insert(0, normalized_translations.toDF("word", "meaning"))
    ranked = union_all(
        source.withColumn("priority", lit(-rank)) for rank, source in enumerate(sources)
    )
    expansions = materialize(
        ranked.groupBy("word").agg(
            stable_max_by("meaning", "priority").alias("meaning")
        ),
        "meanings",
    )
    disambiguations = create_inline_table(
        titles.sparkSession, _DISAMBIGUATION_MAP.items(), "word string, meaning string"
    )
    return [
        join_lookup(corrections, expansions.select("word"), "word", "anti"),
        expansions,
        disambiguations,
    ]


def _strip_accents(text: Column) -> Column:
    decomposed = {
        letter: unicodedata.normalize("NFD", letter)
        for letter in map(chr, range(0xE0, 0x180))
    }
    base_letters = {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if len(parts) > 1 and letter.islower()
    }
    return translate(text, "".join(base_letters), "".join(base_letters.values()))


def _build_vocabulary(phrases: DataFrame) -> DataFrame:
    return (
        phrases.select(explode("words").alias("word"), "uses")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


def _extract_initials(words: Column | str) -> Column:
    return array_join(transform(words, lambda word: left(word, lit(1))), "")


def _find_typo_corrections(phrases: DataFrame) -> DataFrame:
    """Return each misspelled `word` with its correction as `meaning`."""
    vocabulary = _build_vocabulary(phrases).filter(F.length("word") >= _MIN_TYPO_LENGTH)
    a, b = (struct(f"{side}.uses", f"{side}.word") for side in "ab")
    pairs = find_one_edit_pairs(vocabulary, [], "word").select(
        least(a, b).alias("rare"), greatest(a, b).alias("common")
    )
    typos = pairs.filter(col("common.uses") >= _MIN_FREQUENCY_RATIO * col("rare.uses"))
    return typos.groupBy("rare.word").agg(F.max("common")["word"].alias("meaning"))


def _find_abbreviations(phrases: DataFrame, typos: DataFrame) -> DataFrame:
    """Return each abbreviated `word` with its expansion as `meaning`.

    A word's context (`setting`) is the sorted initials of its title, which stay the same even when neighboring words
    are also abbreviated.
    """
    vocabulary = _build_vocabulary(phrases)
    valid_words = join_lookup(vocabulary.filter("uses > 1"), typos, "word", "anti")
    short_forms = _generate_short_forms(valid_words.toDF("meaning", "full_uses"))
    candidates = (
        join_lookup(short_forms, vocabulary, "word")
        .filter("full_uses > uses")
        .distinct()
    )
    phrase_contexts = phrases.withColumn(
        "setting", xxhash64(_extract_initials(sort_array("words")))
    )
    word_contexts = phrase_contexts.withColumn("word", explode("words"))
    context_counts = word_contexts.groupBy("word", "setting").agg(
        F.sum("uses").alias("there")
    )
    full_form_counts = context_counts.toDF("meaning", "setting", "full")
    shared_contexts = join_lookup(candidates, context_counts, "word").join(
        full_form_counts, ["meaning", "setting"]
    )
    scored = shared_contexts.groupBy("word", "uses", "meaning").agg(
        F.sum(least("there", "full")).alias("explained"),
        F.sum(col("there") * log1p("full")).alias("support"),
    )
    return (
        scored.filter("2 * explained >= uses")
        .groupBy("word")
        .agg(stable_max_by("meaning", "support").alias("meaning"))
    )


def _generate_short_forms(words: DataFrame) -> DataFrame:
    """Generate each possible abbreviation of a `meaning`: a prefix, optional later consonant, optional last letter."""
    suffix = substr("meaning", col("kept") + 1)
    consonants = array_union(
        regexp_extract_all(suffix, lit("[^aeiou](?=.)"), 0), array(lit(""))
    )
    return (
        words.withColumn(
            "kept", explode(sequence(lit(1), lit(_MAX_ABBREVIATION_PREFIX_LENGTH)))
        )
        .withColumn("middle", explode(consonants))
        .withColumn("end", explode(array(lit(""), right(suffix, lit(1)))))
        .select(
            *words.columns,
            concat(left("meaning", "kept"), "middle", "end").alias("word"),
        )
        .filter(F.length("word").between(3, F.length("meaning") - 2))
    )


def _find_acronyms(phrases: DataFrame) -> DataFrame:
    """Return each `word` that is an acronym with its expansion as `meaning`."""
    word_positions = phrases.select("*", posexplode("words").alias("at", "word"))

    def hash_context(length: Column) -> Column:
        return xxhash64(
            F.slice("words", 1, "at"),
            "at",
            F.slice("words", col("at") + length + 1, size("words")),
        )

    ngram = F.slice("words", col("at") + 1, "length")
    expansions = (
        word_positions.withColumn("length", explode(lit(_ACRONYM_LENGTHS)))
        .filter(size(ngram) == col("length"))
        .select(
            _extract_initials(ngram),
            hash_context(col("length")),
            array_join(ngram, " "),
            "uses",
        )
        .toDF("word", "around", "meaning", "full")
    )
    word_contexts = word_positions.select(
        "word", hash_context(lit(1)).alias("around"), col("uses").alias("there")
    )
    scored = (
        join_lookup(expansions, word_contexts, ["word", "around"])
        .filter("full > there")
        .groupBy("word", "meaning")
        .agg(F.sum("there").alias("explained"), F.sum("full").alias("support"))
    )
    acronyms = join_lookup(scored, _build_vocabulary(phrases), "word").filter(
        "2 * explained >= uses"
    )
    return acronyms.groupBy("word").agg(
        stable_max_by("meaning", "support").alias("meaning")
    )
