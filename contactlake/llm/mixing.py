"""Mix sources to target weights with Pfair scheduling, using only DataFrame functions.

See Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996). Block `k` of a
source with share `w` is released at slot `floor(k / w)` and due by `ceil((k + 1) / w)`. Earliest-deadline-first (EDF)
scheduling meets every deadline, so after any number of slots each source is less than one block from its share. The
schedule repeats after one cycle of the weights, which is split into chunks that tasks compute independently.

Sources of equal weight are scheduled as one group (`team`) and share its slots round-robin. Each scheduling window of
the group lies within that of the source it is assigned to, so every source meets its own deadlines. Regardless of the
number of sources, a cycle of `n` slots has fewer than `sqrt(2 * n)` groups.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from contactlake.functions.text import quoted
from contactlake.llm.frames import number_rows_within_group, unpack_rows, pack_row
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import create_inline_table

MAX_CYCLE_LENGTH = 10_000
OTHER_SOURCES = None

_MIN_CHUNK_SLOTS = 256
_LANE_FIELDS = ("weight", "team", "members", "seat")

type Weights = Mapping[str | None, int | float]


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    seed: int = 0,
    size_column: str | None = None,
) -> DataFrame:
    """Schedule every document, in blocks of `block_size` documents from the same source.

    `weights` is either a DataFrame of `source` and integer `quota`, with any row count and sum (see
    `compute_tempered_weights`), or a mapping from source to relative weight. Relative weights must reduce to integers
    that sum to at most `MAX_CYCLE_LENGTH`, as shares with four decimals do. Null and unlisted sources share the weight
    of `OTHER_SOURCES`, which defaults to 0.

    Adds `target_weight`, the source's zero-based `block` with its `release`, `deadline` and `slot`, the document's
    `position`, and `in_mix`. With quotas, the mix includes each source's documents up to its quota; positions are
    contiguous if blocks are single documents and every quota is filled. With relative weights, the mix ends when the
    first source runs out of full blocks, and positions are contiguous up to that point. Later documents keep their
    positions, so the remaining sources stay in proportion. A source with weight 0 is excluded from the mix and has
    null positions.

    If `size_column` is set (e.g. a token count), weights, blocks and positions are measured in its unit; a size that
    is null or below 1 counts as 1. A document is never split and belongs to the block where it starts, so a source may
    run ahead by one extra document. Scheduling cost grows with the sum of the quotas, regardless of their unit.

    Within a source, documents are shuffled by a hash of `doc_id` and `seed`. Rows with null or duplicate ids get
    distinct positions. Document text is not inspected, input columns that collide with output columns are overwritten,
    and empty input produces an empty result.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    lanes, turns = _assign_lanes(docs.sparkSession, weights)
    cycle = materialize(
        build_pfair_cycle(docs.sparkSession, turns).withColumnRenamed("lane", "team"),
        "cycle",
    )
    cycle = cycle.hint("broadcast" if sum(turns) <= MAX_CYCLE_LENGTH else "merge")
    period = lit(sum(turns))
    weight = col("lane.weight")

    def assign_slots(blocks: DataFrame) -> DataFrame:
        turn = try_mod("block", weight) * col("lane.members") + col("lane.seat")
        joined = blocks.withColumns({"team": col("lane.team"), "turn": turn}).join(
            cycle, ["team", "turn"], "left"
        )
        return joined.withColumn(
            "slot", _try_integer_divide(col("block"), weight) * period + col("phase")
        )

    defaults = lanes.filter(col("source").isNull()).select(
        "lane.*"
    ).first() or dict.fromkeys(_LANE_FIELDS, 0)
    default_lane = struct(
        *(lit(defaults[name]).cast("bigint").alias(name) for name in _LANE_FIELDS)
    )
    doc_id = col("row.doc_id")
    rows = docs.select(pack_row(docs), "source", _size(size_column).alias("size")).join(
        lanes, "source", "left"
    )
    rows = rows.select("row", coalesce("lane", default_lane).alias("lane"), "size")
    numbered, sizes = number_rows_within_group(
        rows, "lane", xxhash64(doc_id, lit(seed)), [doc_id], col("size")
    )
    if isinstance(weights, DataFrame):
        in_mix = col("number") < weight
    else:
        full_blocks = _try_integer_divide(zeroifnull("total"), lit(block_size))
        first_missing = assign_slots(
            lanes.join(sizes, "lane", "left").withColumn("block", full_blocks)
        )
        in_mix = col("slot") < first_missing.agg(F.min("slot")).first()[0]

    scheduled = assign_slots(
        numbered.withColumn(
            "block", _try_integer_divide(col("number"), lit(block_size))
        )
    )
    output_columns = {
        "target_weight": zeroifnull(try_divide(weight, period)),
        "block": col("block"),
        "release": _release_slot(col("block"), weight, period),
        "deadline": _deadline_slot(col("block"), weight, period),
        "slot": col("slot"),
        "position": col("slot") * block_size + col("number") % block_size,
        "in_mix": coalesce(in_mix, lit(False)),
    }
    return unpack_rows(scheduled, output_columns)


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, size_column: str | None = None
) -> DataFrame:
    """Return a `quota` per `source` that downsamples oversized sources and never exceeds a source's size.

    A source's size is its document count, or its sum of `size_column`. Sizes above the mean are capped at
    `mean * (size / mean) ** exponent`, rounded up. The null source is treated like any other.
    """
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(_size(size_column)).alias("size")), "sources"
    )
    mean = sizes.agg(avg("size")).scalar()
    return sizes.select(
        "source",
        least("size", ceil(mean * (col("size") / mean) ** exponent)).alias("quota"),
    )


def build_pfair_cycle(spark: SparkSession, turns: Sequence[int]) -> DataFrame:
    """Build one cycle of the EDF schedule: the `phase` of each `turn` of each `lane`, all zero-based.

    Lane `i` is scheduled `turns[i]` times, and deadline ties go to the lower lane. Each chunk of the cycle starts with
    exactly the backlog that a sequential run would have at that slot, so the result matches a sequential run.
    """
    period = lit(sum(turns))
    chunk_size = max(_MIN_CHUNK_SLOTS, len(turns))
    lanes = broadcast(
        create_inline_table(
            spark, enumerate(turns), "lane bigint, turns bigint"
        ).filter("turns > 0")
    )
    chunks = materialize(_split_cycle(lanes, sum(turns), chunk_size), "stretches")

    def enqueue_released(queue: Column, slot: Column) -> Column:
        scheduled = F.slice(queue, 1, slot["offset"])
        pending = F.slice(queue, slot["offset"] + 1, size(queue))
        return concat(scheduled, sort_array(concat(pending, slot["released"])))

    backlog = coalesce(sort_array("carried"), array())
    schedule = aggregate(
        F.filter("slots", lambda slot: size(slot["released"]) > 0),
        _cast_to_queue(backlog),
        enqueue_released,
    )
    slots = chunks.join(
        _compute_backlog(chunks, lanes, period), "start", "left"
    ).select(
        "start", posexplode(F.slice(schedule, 1, chunk_size)).alias("offset", "block")
    )
    return slots.select(
        (col("start") + col("offset")).alias("phase"), "block.lane", "block.turn"
    )


def _split_cycle(lanes: DataFrame, period: int, chunk_size: int) -> DataFrame:
    """Split the cycle into chunks, each with a `start`, an `end` and an array of `slots`.

    Each slot has its `offset`, the blocks `released` at it, and the minimum queue length (`fewest`) after it or any
    later slot in the chunk. No slot is idle, so the queue length does not depend on which blocks were scheduled.
    """
    spark = lanes.sparkSession
    start = col("start")
    turns = col("turns")
    period_col = lit(period)
    end = least(start + chunk_size, period_col)
    chunk_lanes = spark.range(0, period, chunk_size).toDF("start").crossJoin(lanes)
    first = _count_released_before(start, turns, period_col)
    last = _count_released_before(end, turns, period_col) - 1
    blocks = chunk_lanes.filter(first <= last).withColumn(
        "turn", explode(sequence(first, last))
    )
    releases = blocks.select(
        _release_slot(col("turn"), turns, period_col).alias("phase"), _block(period_col)
    )
    offset = col("phase") % chunk_size
    slots = (
        releases.unionByName(
            spark.range(period).toDF("phase"), allowMissingColumns=True
        )
        .groupBy(
            (col("phase") - offset).alias("start"), offset.cast("int").alias("offset")
        )
        .agg(collect_list("block").alias("released"))
        .join(
            chunk_lanes.groupBy("start").agg((F.sum(first) - start).alias("backlog")),
            "start",
        )
    )
    window = Window.partitionBy("start")
    return (
        slots.withColumn(
            "waiting",
            col("backlog") + F.sum(size("released") - 1).over(window.orderBy("offset")),
        )
        .withColumn("fewest", F.min("waiting").over(window.orderBy(desc("offset"))))
        .groupBy("start")
        .agg(
            sort_array(collect_list(struct("offset", "released", "fewest"))).alias(
                "slots"
            )
        )
        .withColumn("end", end)
    )


def _compute_backlog(chunks: DataFrame, lanes: DataFrame, period: Column) -> DataFrame:
    """Return the blocks that are released but not yet scheduled (`carried`) at the `start` of each chunk.

    Only a lane's latest block can still be pending. Of the blocks released up to a given slot, the number still pending
    is bounded by the minimum queue length since then (`room`), and those with the latest deadlines remain.
    """
    latest_blocks = (
        chunks.select("start", "end", col("slots.fewest").alias("fewest"))
        .crossJoin(lanes)
        .withColumn(
            "turn", _count_released_before(col("end"), col("turns"), period) - 1
        )
        .withColumn("release", _release_slot(col("turn"), col("turns"), period))
        .withColumn(
            "fewest", col("fewest")[greatest(col("release") - col("start"), lit(0))]
        )
        .withColumn(
            "room",
            F.min("fewest")
            .over(Window.partitionBy("lane", "turn").orderBy("start"))
            .cast("int"),
        )
    )

    def enqueue_bounded(queue: Column, entry: Column) -> Column:
        return F.slice(
            sort_array(concat(queue, array(entry["block"])), asc=False),
            1,
            entry["room"],
        )

    by_release = sort_array(collect_list(struct("release", "room", _block(period))))
    return latest_blocks.groupBy(col("end").alias("start")).agg(
        aggregate(by_release, _cast_to_queue(array()), enqueue_bounded).alias("carried")
    )


def _assign_lanes(
    spark: SparkSession, weights: Weights | DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return each `source` with its `lane` (weight, group and index in the group), and each group's slots per cycle."""
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy("source").agg(
            zeroifnull(F.sum("quota")).alias("weight")
        )
        if dict(weights_df.dtypes)["weight"] != "bigint":
            raise ValueError("quotas must be whole numbers")
        sort_key = xxhash64("source")
    else:
        source_weights = {OTHER_SOURCES: 0, **weights}
        weights_df = create_inline_table(
            spark,
            zip(source_weights, _to_integer_weights(list(source_weights.values()))),
            "source string, weight bigint",
        )
        sort_key = lit(0).cast("bigint")
    numbered, sizes = number_rows_within_group(
        weights_df, "weight", sort_key, [col("source")]
    )
    groups = [
        (weight, group_id, group_size)
        for group_id, (weight, group_size) in enumerate(sorted(sizes.collect()))
    ]
    if any(weight < 0 for weight, _, _ in groups):
        raise ValueError("quotas must not be negative")
    lanes = numbered.withColumnRenamed("number", "seat").join(
        create_inline_table(
            spark, groups, "weight bigint, team bigint, members bigint"
        ),
        "weight",
    )
    materialized = materialize(
        lanes.select("source", struct(*_LANE_FIELDS).alias("lane")), "lanes"
    )
    return materialized, [weight * group_size for weight, _, group_size in groups]


def _size(column: str | None) -> Column:
    return (
        lit(1)
        if column is None
        else greatest(col(quoted(column)).cast("bigint"), lit(1))
    )


def _block(period: Column) -> Column:
    """Return a lane's `turn` as a struct that sorts by earliest deadline first."""
    return struct(
        _deadline_slot(col("turn"), col("turns"), period).alias("deadline"),
        "lane",
        "turn",
    ).alias("block")


def _cast_to_queue(blocks: Column) -> Column:
    return blocks.cast("array<struct<deadline: bigint, lane: bigint, turn: bigint>>")


def _release_slot(block: Column, turns: Column, period: Column) -> Column:
    return _try_integer_divide(_multiply_exact(block, period), turns)


def _deadline_slot(block: Column, turns: Column, period: Column) -> Column:
    return _try_integer_divide(_multiply_exact(block + 1, period) + (turns - 1), turns)


def _count_released_before(slot: Column, turns: Column, period: Column) -> Column:
    return _try_integer_divide(_multiply_exact(slot, turns) + (period - 1), period)


def _multiply_exact(left: Column, right: Column) -> Column:
    """Multiply as decimals, because the product of two counts in the billions overflows 64 bits."""
    return left.cast("decimal(19, 0)") * right


def _try_integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, or null if the divisor is 0."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def _to_integer_weights(weights: Sequence[int | float]) -> list[int]:
    """Return the smallest integers with the same proportions as `weights`."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    if min(exact_weights) < 0 or not (total := sum(exact_weights)):
        raise ValueError("weights must not be negative, and one must be positive")
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    if period > MAX_CYCLE_LENGTH:
        raise ValueError(
            f"these weights repeat only after {period} blocks; round them to parts of {MAX_CYCLE_LENGTH}"
        )
    return [int(weight / total * period) for weight in exact_weights]
