"""Pack pieces into sequences with the minimum bin slack heuristic.

See Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem" (1999), and Fleszar and
Hindi, "New Heuristics for One-Dimensional Bin-Packing" (2002), who start each bin with the longest remaining piece.
Pieces of equal length are interchangeable, so bins are planned from a histogram of at most `capacity` lengths,
regardless of corpus size. Spark then numbers the pieces of each length and joins them to the planned placements.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from contactlake.llm.frames import number_rows_within_group, unpack_rows, pack_row
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import create_inline_table

_PLACEMENT_SCHEMA = "length bigint, first bigint, last bigint, per_bin bigint, first_bin bigint, first_offset bigint"
_MAX_STRIDE_CANDIDATES = 512


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces into sequences of at most `capacity`, adding a `sequence_id` and a contiguous `offset`.

    `pieces` requires `doc_id`, `piece` and `length`; a length that is null or outside 1 to `capacity` raises
    ValueError. Pieces of equal length are ordered by a hash of `doc_id` and `piece`, and duplicate rows or rows with
    null ids get distinct placements. Other columns pass through unless they collide with an output column. Empty input
    produces an empty result.

    Sequence ids are consecutive from 0 and permuted to spread each bin pattern evenly. Any range of ids therefore
    contains long and short documents, and hence each source of a mix, in roughly their overall proportions.
    """
    materialized = materialize(pieces, "pieces")
    key_columns = [col("row.doc_id"), col("row.piece")]
    rows = materialized.select(pack_row(materialized), "length")
    numbered, sizes = number_rows_within_group(
        rows, "length", xxhash64(*key_columns), key_columns
    )
    counts = dict(sizes.limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be within 1 to {capacity}")

    plan = list(plan_bins(counts, capacity))
    placements = create_inline_table(
        pieces.sparkSession, _places(plan), _PLACEMENT_SCHEMA
    )
    assigned = numbered.join(broadcast(placements), "length").filter(
        col("number").between(col("first"), col("last"))
    )
    output_columns = {
        "sequence_id": _permute_index(
            expr("first_bin + (number - first) div per_bin"),
            sum(n_bins for _, n_bins in plan),
        ),
        "offset": expr("first_offset + (number - first) % per_bin * length"),
    }
    return unpack_rows(assigned, output_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `length`, concatenated `ids`, and ordered piece `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern (piece count per length) with the number of bins that use it.

    A pattern is repeated until too few pieces remain. This at least halves the count of one length, so there are at
    most `capacity * log2(pieces)` patterns, and in practice little more than one per length.
    """
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= n_bins * per_bin
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter:
    """Select the available pieces with the largest total length that does not exceed `capacity`.

    Bit `s` of the `reachable` bitset is set if some subset sums to `s`. Lengths are tried in the given order until an
    exact fit is found; passing them longest first saves the short pieces for gaps that only they can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in counts.items():
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _permute_index(index: Column, total: int) -> Column:
    """Permute the indices below `total` so that any consecutive range is spread evenly. The last index is unchanged."""
    return (
        ((index.cast("decimal(19, 0)") + 1) * _find_coprime_stride(total) - 1)
        % max(1, total)
    ).cast("bigint")


def _find_coprime_stride(total: int) -> int:
    """Find a stride coprime to `total` near its golden section. Small continued-fraction terms give an even spread."""

    def sum_continued_fraction_terms(divisor: int, dividend: int = total) -> int:
        return (
            dividend // divisor
            + sum_continued_fraction_terms(dividend % divisor, divisor)
            if divisor
            else 0
        )

    golden_stride = int(total * (math.sqrt(5) - 1) / 2)
    candidates = range(
        max(1, golden_stride - _MAX_STRIDE_CANDIDATES // 2),
        golden_stride + _MAX_STRIDE_CANDIDATES // 2,
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, total) == 1),
        key=sum_continued_fraction_terms,
    )


def _places(plan: Iterable[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield one placement row per pattern and length, with the range of piece numbers assigned to it."""
    assigned, first_bin = Counter(), 0
    for pattern, n_bins in plan:
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + n_bins * per_bin - 1, per_bin, first_bin, offset
            assigned[length] += n_bins * per_bin
            offset += length * per_bin
        first_bin += n_bins
