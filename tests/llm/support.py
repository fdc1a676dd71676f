"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from contactlake.sources.tables import create_inline_table
from tests.support import to_sorted_rows, rows

# Names that collide with the operators' temporary columns, plus names that require quoting.
CLASHING_NAMES = (
    "row content digest salt members winner lane turn stripe number before version cleaned dropped owner shard "
    "component first last count dimensions a.b x`y"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession,
    records: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` records spread across several partitions."""
    return create_inline_table(
        spark, records, "doc_id bigint, text string"
    ).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of `CLASHING_NAMES`, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_intact(df: DataFrame) -> None:
    """Assert that the columns added by `with_clashing_columns` are unchanged in every row."""
    table = df.toArrow()
    assert all(set(table[name].to_pylist()) == {name} for name in CLASHING_NAMES)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_TO_LOWER)


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate a list of random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as a DuckDB query over the documents in `data_dir`."""
    connection = duckdb.connect()
    connection.read_parquet(str(Path(data_dir) / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(query).to_arrow_table()
    assert df.columns == expected.column_names
    assert rows(df) == to_sorted_rows(expected)
