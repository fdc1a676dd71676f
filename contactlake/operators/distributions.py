"""Distribution statistics for numeric columns: exact quantiles, histograms and kernel density estimates."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from contactlake.operators.grouping import count_rows, value_counts
from contactlake.operators.joins import join_lookup
from contactlake.operators.ordering import aggregate_preceding, assign_range_blocks
from contactlake.sources.tables import create_inline_table

# Beyond this many bandwidths, a Gaussian kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF_BANDWIDTHS = 39
_NEGLIGIBLE_DENSITY = 1e-200


def exact_summary(
    df: DataFrame, group: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per group, interpolated at position `p * (n - 1)` of the sorted non-null values.

    Spark's `percentile` holds all of a group's distinct values in one task, so this counts and ranks them in blocks.
    The same counts provide `non_null`, `mean`, the sample `std_dev`, `min_value` and `max_value`.
    """
    counts = count_rows(df.filter(col(column).isNotNull()), [*group, column])
    blocks = assign_range_blocks(counts, [*group, column])
    ranked = aggregate_preceding(
        blocks, group, [column], {"_smaller": ("sum", col("row_count"))}
    )
    value = col(column).cast("double")
    weight = col("row_count")
    mean = when(F.min(value) == F.max(value), F.min(value)).otherwise(
        F.sum(weight * value) / F.sum(weight)
    )
    group_stats = blocks.groupBy(*group).agg(
        (F.sum(weight) - 1).alias("_last"), mean.alias("_mean")
    )

    def value_at(position: Column) -> Column:
        return F.max(when(col("_smaller") <= position, value))

    def quantile(fraction: float) -> Column:
        position = col("_last") * fraction
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return when(low == high, low).otherwise(
            low + (high - low) * F.max(position - floor(position))
        )

    joined = join_lookup(ranked, group_stats, group, nulls_match=True)
    return joined.groupBy(*group).agg(
        F.sum(weight).alias("non_null"),
        F.max("_mean").alias("mean"),
        sqrt(
            try_divide(F.sum(weight * (value - col("_mean")) ** 2), F.max("_last"))
        ).alias("std_dev"),
        F.min(value).alias("min_value"),
        *(quantile(fraction).alias(name) for name, fraction in quantiles.items()),
        F.max(value).alias("max_value"),
    )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count the non-null values in equal-width bins from the minimum to the maximum, including empty bins.

    Only the last bin includes its upper edge. Integers are binned using exact arithmetic, and the range of a constant
    column is widened by 0.5 on each side.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    spark = df.sparkSession
    values = df.select(column).dropna()
    low, high = values.agg(F.min(column), F.max(column)).first()
    edges_schema = "bin_no int, bin_low double, bin_high double"
    if low is None:
        return create_inline_table(spark, [], f"{edges_schema}, row_count bigint")
    if low == high:
        low, high, bin_index = low - 0.5, high + 0.5, lit(bins // 2)
    elif isinstance(values.schema[0].dataType, IntegralType):
        scaled = (col(column).cast("decimal(20,0)") - low) * bins
        bin_index = call_function(
            "div", scaled, lit(str(high - low)).cast("decimal(20,0)")
        )
    else:
        bin_index = floor((col(column) - low) * bins / (high - low))
    counts = count_rows(
        values.select(least(bin_index + 1, lit(bins)).cast("int").alias("bin_no")),
        ["bin_no"],
    )
    edges = [
        float((low * (bins - index) + high * index) / bins) for index in range(bins + 1)
    ]
    all_bins = create_inline_table(
        spark, zip(range(1, bins + 1), edges, edges[1:]), edges_schema
    )
    return all_bins.join(counts, "bin_no", "left").fillna({"row_count": 0})


def density_curve(
    df: DataFrame, column: str, points: int = 200, bins: int = 30
) -> DataFrame:
    """Estimate the Gaussian kernel `density` at evenly spaced positions `x`, using Scott's rule for the bandwidth.

    `scaled_count` scales the density to a histogram with `bins` bins. Fewer than two distinct values yield no rows.
    """
    if points < 2:
        raise ValueError("a curve needs at least two points")
    spark = df.sparkSession
    values = df.select(col(column).cast("double").alias("value")).dropna()
    n, std_dev, low, high = values.agg(
        count("*"), stddev_samp("value"), F.min("value"), F.max("value")
    ).first()
    if low == high:
        return create_inline_table(
            spark, [], "point_no int, x double, density double, scaled_count double"
        )
    bandwidth = std_dev * n**-0.2
    step = (high - low) / (points - 1)
    x = when(col("point_no") == points, high).otherwise(
        low + (col("point_no") - 1) * step
    )
    nearest_point = F.round((col("value") - low) / step).cast("int") + 1
    radius = int(_KERNEL_CUTOFF_BANDWIDTHS * bandwidth / step) + 1
    points_in_range = sequence(
        greatest(nearest_point - radius, lit(1)),
        least(nearest_point + radius, lit(points)),
    )
    z = (x - col("value")) / bandwidth
    kernel_sums = (
        value_counts(values, "value")
        .withColumn("point_no", explode(points_in_range))
        .groupBy("point_no")
        .agg(F.sum(col("row_count") * exp(-z * z / 2)).alias("kernel_sum"))
    )
    estimate = col("kernel_sum") / (n * bandwidth * math.sqrt(2 * math.pi))
    density = when(estimate >= _NEGLIGIBLE_DENSITY, estimate).otherwise(0.0)
    grid = create_inline_table(spark, zip(range(1, points + 1)), "point_no int")
    return grid.join(kernel_sums, "point_no", "left").select(
        "point_no",
        x.alias("x"),
        density.alias("density"),
        (density * (n * (high - low) / bins)).alias("scaled_count"),
    )
