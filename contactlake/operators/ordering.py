"""Running aggregates, row numbering and top-k queries that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    spark_partition_id,
    zeroifnull,
)

from contactlake.operators.joins import join_lookup
from contactlake.sources.scratch import materialize

BLOCK_COLUMN = "_block"

# Maps each aggregate name to its aggregate function and a function that merges two partial results.
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def assign_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by `order` into evenly sized blocks and tag each row with its block ID."""
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, spark_partition_id()),
        "blocks",
    )


def aggregate_preceding(
    blocks: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, tuple[str, Column]],
    reverse: bool = False,
) -> DataFrame:
    """For each `name: (kind, value)`, add the `sum`, `min` or `max` of the value over the group's preceding rows.

    `blocks` must be range-partitioned by group, then order. A window runs within each block and is merged with the
    totals of earlier blocks, so a skewed group is spread across tasks. `reverse` aggregates the following rows instead.
    """
    direction = desc if reverse else asc
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    local_window = preceding_rows.partitionBy(BLOCK_COLUMN, *group).orderBy(
        *map(direction, order)
    )
    carry_window = preceding_rows.partitionBy(*group).orderBy(direction(BLOCK_COLUMN))
    block_totals = []
    carry_exprs = {}
    local_exprs = {}
    combined_exprs = {}
    for name, (kind, value) in aggregates.items():
        aggregate, combine = _AGGREGATES[kind]
        carry_column = f"_carried_{name}"
        block_totals.append(aggregate(value).alias(carry_column))
        carry_exprs[carry_column] = aggregate(carry_column).over(carry_window)
        local_exprs[name] = aggregate(value).over(local_window)
        combined_exprs[name] = combine(col(name), col(carry_column))
    # Only a group that continues from an earlier block has a carry-over, so at most one row per block is broadcast.
    carryovers = (
        blocks.groupBy(BLOCK_COLUMN, *group)
        .agg(*block_totals)
        .withColumns(carry_exprs)
        .dropna(how="all", subset=list(carry_exprs))
    )
    joined = join_lookup(
        blocks.withColumns(local_exprs),
        broadcast(carryovers),
        [BLOCK_COLUMN, *group],
        "left",
        nulls_match=True,
    )
    return joined.withColumns(combined_exprs).drop(*carry_exprs)


def add_row_numbers_by_run(
    df: DataFrame, run_key: Sequence[str], position_column: str, output_column: str
) -> DataFrame:
    """Number rows 1..n by run key, then position. Positions must be consecutive within each run.

    Only the per-run counts are sorted and summed; each row number is the row's position plus its run's offset.
    """
    run_sizes = df.groupBy(*run_key).agg(
        count("*").alias("_size"), F.min(position_column).alias("_first")
    )
    prefix_sums = aggregate_preceding(
        assign_range_blocks(run_sizes, run_key),
        [],
        run_key,
        {"_before": ("sum", col("_size"))},
    )
    offsets = prefix_sums.select(
        *run_key, (col("_before") - col("_first") + 1).alias("_offset")
    )
    return (
        join_lookup(df, offsets, run_key)
        .select((col("_offset") + col(position_column)).alias(output_column), "*")
        .drop("_offset")
    )


def add_surrogate_id(
    df: DataFrame, id_column: str = "id", order_by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a column of consecutive IDs 1..n, by `order_by` or the current row order, unless it already exists."""
    if id_column in df.columns:
        return df
    ordered = df.orderBy(*order_by) if order_by else df
    with_positions = ordered.withColumns(
        {"_run": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    return add_row_numbers_by_run(
        materialize(with_positions, "placed"), ["_run"], "_position", id_column
    ).drop("_run", "_position")


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1. Each task shuffles only its local top `k` per group."""
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(col(rank_column) <= k)


def top_rows(
    df: DataFrame, order: Sequence[Column | str], k: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the top `k` rows, with a 1-based rank as the first column."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order)).alias(rank_column), "*")
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows by `order_by`, or `n` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def count_and_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` rows sorted by all columns, nulls last, with `row_rank` and `total_matches` columns."""
    ranked = top_rows(df, [asc_nulls_last(name) for name in df.columns], n, "row_rank")
    return ranked.select(
        "row_rank", df.agg(count("*")).scalar().alias("total_matches"), *df.columns
    )


def sample_keys(
    df: DataFrame, column: str, k: int = 5, seed: int | str = 0
) -> DataFrame:
    """Uniformly sample up to `k` distinct non-null keys, numbered by `draw`.

    Keys are ordered by a seeded hash, so the sample does not depend on partitioning.
    """
    seeded_hash = sha2(concat_ws(":", lit(str(seed)), col(column).cast("string")), 256)
    return top_rows(
        df.select(column).dropna().distinct(), [seeded_hash, column], k, "draw"
    )
