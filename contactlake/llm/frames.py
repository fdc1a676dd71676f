"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright, struct

from contactlake.functions.text import quoted
from contactlake.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default suits small rows. With document text, each task would hold several 64 MB off-heap buffers.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def materialize_lookup(lookup: DataFrame, purpose: str) -> DataFrame:
    """Materialize a lookup table of narrow, fixed-width rows for joining with documents.

    Tables with at most `MAX_BROADCAST_ROWS` rows are broadcast to avoid shuffling the document text. Larger tables
    use a shuffle join.
    """
    materialized = materialize(lookup, purpose)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with intermediate columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def unpack_rows(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Reverse `pack_row` and append `result_columns`, which replace input columns of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        *(column.alias(name) for name, column in result_columns.items()),
    )


def number_rows_within_group(
    df: DataFrame,
    group: str,
    sort_hash: Column,
    tie_breakers: Sequence[Column],
    size: Column | int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a zero-based `number` within their non-null group, along with each group's `total`.

    Each row advances the numbering by `size`. Rows are ordered by `sort_hash`, a 64-bit hash, then by `tie_breakers`.
    Each group is split into hash-range buckets (`stripe`) that are numbered independently, so a skewed group is
    spread across all tasks. `df` is scanned twice.
    """
    size = lit(size)
    bucket_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )
    bucketed = df.withColumn("stripe", shiftright(sort_hash, 64 - bucket_bits))
    bucket_totals = materialize(
        bucketed.groupBy(group, "stripe").agg(F.sum(size).alias("total")), "stripes"
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy(group).orderBy("stripe")
    ) - col("total")
    running_window = (
        Window.partitionBy(group, "stripe")
        .orderBy(sort_hash, *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_in_bucket = F.sum(size).over(running_window) - size
    numbered = (
        bucketed.withColumn("number", offset_in_bucket)
        .join(
            bucket_totals.select(group, "stripe", bucket_offset.alias("before")),
            [group, "stripe"],
        )
        .withColumn("number", col("before") + col("number"))
    )
    return numbered.drop("stripe", "before"), bucket_totals.groupBy(group).agg(
        F.sum("total").alias("total")
    )
