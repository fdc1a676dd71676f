"""Group-by helpers for counting and collecting values per key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lower,
    sort_array,
    struct,
)

from contactlake.sources.tables import create_inline_table


def count_rows(
    df: DataFrame, key_columns: Sequence[str], output_column: str = "row_count"
) -> DataFrame:
    """Count the rows per key, treating nulls as equal."""
    return df.groupBy(*key_columns).agg(count("*").alias(output_column))


def count_distinct(
    df: DataFrame, key_columns: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Count the distinct non-null values per key. Deduplicating first spreads a hot key across partitions by value."""
    return (
        df.select(*key_columns, column)
        .distinct()
        .groupBy(*key_columns)
        .agg(count(column).alias(output_column))
    )


def repartition_by_size(
    df: DataFrame, key_columns: Sequence[str], total_size: int, size_per_task: int
) -> DataFrame:
    """Repartition by key, with one partition per `size_per_task` of the measured `total_size`.

    A subsequent group-by on the same key needs no extra shuffle, and memory per task stays flat as the table grows.
    """
    return df.repartition(
        max(
            total_size // size_per_task + 1,
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        *key_columns,
    )


def fill_missing_counts(
    counts: DataFrame, column: str, labels: Iterable[str]
) -> DataFrame:
    """Return the counts for each label, filling in zeros for labels missing from `counts`."""
    return (
        create_inline_table(counts.sparkSession, zip(labels), f"{column} string")
        .join(counts, column, "left")
        .fillna(0)
    )


def stable_max_by(value_column: str, score_column: str) -> Column:
    """Aggregate to the value with the highest score. Unlike `max_by`, ties always resolve to the lowest value."""
    return F.min(struct(-col(score_column), value_column))[value_column]


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the `row_count` of each non-null value."""
    return count_rows(df.filter(col(column).isNotNull()), [column])


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur in more than one row, with their `row_count`."""
    return (
        df.groupBy(column).agg(count(column).alias("row_count")).filter("row_count > 1")
    )


def distinct_values(df: DataFrame, column: str, drop_null: bool = False) -> DataFrame:
    """Return the distinct values of a column."""
    values = df.select(column).distinct()
    return values.dropna() if drop_null else values


def concat_by_key(
    df: DataFrame, key: str, column: str, output_column: str, separator: str = " "
) -> DataFrame:
    """Lowercase, sort and concatenate the non-null values of each non-null key. Duplicates are kept."""
    concatenated = array_join(sort_array(collect_list(lower(column))), separator)
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(concatenated.alias(output_column))
    )


def collect_by_key(
    df: DataFrame, key: str, column: str, order_by: str, output_column: str
) -> DataFrame:
    """Collect each non-null key's values, sorted by `order_by` with nulls last. Duplicates and null values are kept."""
    sort_struct = struct(col(order_by).isNull(), order_by, col(column).alias("value"))
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(sort_array(collect_list(sort_struct))["value"].alias(output_column))
    )
