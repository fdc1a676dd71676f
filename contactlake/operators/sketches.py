"""Single-pass estimates from mergeable sketches. Only a few kilobytes per group are shuffled, not the raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from contactlake.operators.profiling import cells, aggregate_per_column

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _REGISTER_BITS)


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def build_metrics(column: Column) -> dict[str, Column]:
        return {
            "non_null": count(column),
            "distinct_estimate": hll_sketch_estimate(distinct_sketch(column)),
        }

    return aggregate_per_column(df, build_metrics)


def approx_quantiles(
    df: DataFrame, group: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group. Each estimate is a value from the group with a rank error of at most 0.01%."""
    estimates = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], 10_000
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*group)
        .agg(count("*").alias("value_count"), estimates_by_percentile.alias("points"))
        .select(
            *group, "value_count", explode("points").alias("percent_point", "estimate")
        )
        .select(*group, "percent_point", "value_count", "estimate")
    )


def approx_frequent(
    df: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return each column's frequent items: all with a share of at least `min_share`, none below `min_share - tolerance`.

    The error in `estimated_count` is less than `tolerance / 2` of the column's non-null count, because the
    frequent-items sketch has a relative error of at most `3.5 / capacity`.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must lie between 0 and the share")
    max_items = int(1 / (min_share - tolerance)) + 1
    capacity = max(int(10 / tolerance), max_items)
    top_k = expr(f"approx_top_k(column_value, {max_items}, {capacity})")
    return (
        cells(df)
        .groupBy("column_name")
        .agg(count("*").alias("total"), top_k.alias("top"))
        .select(
            "column_name",
            "total",
            inline("top").alias("column_value", "estimated_count"),
        )
        .filter(col("estimated_count") >= (min_share - tolerance / 2) * col("total"))
        .drop("total")
    )
