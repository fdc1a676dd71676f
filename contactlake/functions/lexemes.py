"""English lexemes for full-text search.

Tokenization runs in Spark. Only plain words are sent to Python, where each task caches their stems.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_union,
    arrow_udf,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
)
from pyspark.sql.types import ArrayType, StringType

from contactlake.functions import stemmer
from contactlake.functions.stemmer import lexeme_of

# Pickle the stemmer by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(stemmer)

WORD_CHAR = r"[\p{L}\p{M}\p{Nd}]"
_WORD_CHARS = f"(?>{WORD_CHAR}+)"
# Match addresses only at the start of a token; retrying after each hyphen would take quadratic time.
_ADDRESS = f"(?<!{WORD_CHAR}[_-]){_WORD_CHARS}(?:[_-]{_WORD_CHARS})*+[.@]{_WORD_CHARS}(?:[.@_-]{_WORD_CHARS})*+"
_HYPHENATED = f"{_WORD_CHARS}(?:-{_WORD_CHARS})++"


def lexemes(text: Column | str) -> Column:
    """Return the sorted, distinct lexemes of lowercase text.

    Tokens containing `@` or `.` are not split, so `bob` does not match `bob@x.example`. Hyphenated words are indexed
    both whole and by part: `directors of land-use` yields `director`, `land`, `land-use` and `use`.
    """
    return merge_lexemes(_extract_compound_tokens(text), stem_words(_words(text)))


def merge_lexemes(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two lexeme arrays."""
    return sort_array(array_union(left, right))


def contains_all_lexemes(document: Column | str, query_lexemes: Column) -> Column:
    """Check whether a document contains every lexeme in a query of any length. An empty query matches nothing."""
    return (size(query_lexemes) > 0) & (
        size(array_except(query_lexemes, document)) == 0
    )


def stem_words(
    words: Column, to_lexeme: Callable[[str], str | None] = lexeme_of
) -> Column:
    """Stem the alphabetic words in an array of lowercase words, dropping stop words and empty strings."""

    @arrow_udf(ArrayType(StringType()))
    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_to_lexeme = lru_cache(maxsize=1 << 17)(to_lexeme)
        for batch in batches:
            encoded = batch.flatten().dictionary_encode()
            stems = pa.array(
                map(cached_to_lexeme, encoded.dictionary.to_pylist()), pa.string()
            ).take(encoded.indices)
            cumulative_valid = np.cumsum(
                np.append(0, stems.is_valid().to_numpy(zero_copy_only=False))
            )
            offsets = np.cumsum(
                np.append(0, batch.value_lengths().fill_null(0).to_numpy())
            )
            yield pa.ListArray.from_arrays(
                pa.array(cumulative_valid[offsets], pa.int32()), stems.drop_null()
            )

    # Mark the UDF nondeterministic so Spark does not duplicate it into every filter and union branch that uses it.
    return stem_batches.asNondeterministic()(words)


def tokenize_query(spark: SparkSession, query: str | None) -> list[str]:
    """Return the lexemes of a search query, tokenized with the same expressions as the indexed text."""
    query_df = spark.createDataFrame(pa.table({"text": [query or ""]}))
    compounds, words = query_df.select(
        _extract_compound_tokens(lower("text")), _words(lower("text"))
    ).first()
    return sorted({*compounds, *map(lexeme_of, words)} - {None})


def _extract_compound_tokens(text: Column | str) -> Column:
    return regexp_extract_all(
        text, lit(f"(?<!{WORD_CHAR})(?:{_ADDRESS}|{_HYPHENATED})"), 0
    )


def _words(text: Column | str) -> Column:
    """Extract the words that are not part of an address. Each address yields an empty string."""
    return regexp_extract_all(text, lit(f"{_ADDRESS}|({_WORD_CHARS})"), 1)
