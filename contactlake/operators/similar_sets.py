"""Exact set similarity join: find each set's best target by Jaccard similarity, using one algorithm at any scale.

Identical sets are deduplicated and their items sorted by ascending frequency. If two sets share `k` items, the first
two shared items lie in the prefix that excludes the last `k - 2` positions of each, so item pairs from the prefixes
serve as join keys, or signatures (Wang et al., "Can We Beat the Prefix Filtering?", 2012). With few distinct items,
pairs are far more selective than single items. Length and positional filters prune most candidates before any overlap
is computed, and skewed signatures are handled by a tiled join.

Given the first two shared items, the similarity depends only on the set sizes and the remaining suffixes, so sets with
the same signature, size and suffix are collapsed before the join. Few items can follow a frequent pair, so the most
common signatures are the cheapest to join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    when,
)

from contactlake.operators.grouping import (
    stable_max_by,
    count_rows,
    repartition_by_size,
)
from contactlake.operators.joins import join_lookup, tiled_join
from contactlake.sources.scratch import materialize

# Loosens the filter bounds so that floating-point rounding cannot prune a true match.
_FLOAT_TOLERANCE = 1e-9
_SETS_PER_TASK = 50_000
_SUFFIX_KEY = ["signature", "size", "rest"]


def find_most_similar(
    sets: DataFrame, threshold: float, tile_rows: int = 1000
) -> DataFrame:
    """Return the most similar target (`partner`) and its `similarity` for each non-target `key` that meets `threshold`.

    `sets` must have a unique `key`, a sorted, distinct, non-empty `items` array, and an `is_target` flag. Ties are
    broken by lowest target key.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sets = materialize(sets, "sets")
    distinct_sets = sets.groupBy("is_target", "items").agg(F.min("key").alias("first"))
    ordered_sets = materialize(_order_items_by_frequency(distinct_sets), "ordered")
    suffixes = _generate_suffixes(
        repartition_by_size(
            ordered_sets, ["first"], ordered_sets.count(), _SETS_PER_TASK
        ),
        threshold,
    )
    distinct_suffixes = materialize(
        suffixes.groupBy("is_target", *_SUFFIX_KEY).agg(
            F.min("first").alias("partner")
        ),
        "endings",
    )
    suffix_matches = _best_match_per_suffix(distinct_suffixes, threshold, tile_rows)
    best_matches = _select_best_match(
        join_lookup(
            suffixes.filter("NOT is_target"), suffix_matches.hint("merge"), _SUFFIX_KEY
        ),
        ["first"],
    )
    matches_by_items = (
        distinct_sets.join(best_matches.hint("merge"), "first")
        .select("items", "partner", "similarity")
        .hint("merge")
    )
    return join_lookup(sets.filter("NOT is_target"), matches_by_items, "items").select(
        "key", "partner", "similarity"
    )


def _order_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode each set's items as a sorted `ordered` array of ids that increase with item frequency."""
    set_items = sets.select("is_target", "first", explode("items").alias("item"))
    item_counts = count_rows(set_items, ["item"], "holders").orderBy("holders", "item")
    item_ids = materialize(
        item_counts.select("item", monotonically_increasing_id().alias("number")),
        "items",
    )
    encoded_items = join_lookup(set_items, item_ids.hint("merge"), "item")
    return encoded_items.groupBy("is_target", "first").agg(
        sort_array(collect_list("number")).alias("ordered")
    )


def _generate_suffixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Generate each prefix `signature` that can start an overlap with a similar set, along with its suffix (`rest`).

    A single-item signature represents an overlap of only that item, which meets the threshold only for tiny sets.
    """
    size = F.size("ordered")
    first_pos = col("one")
    second_pos = col("other")
    ordered_items = col("ordered")
    min_overlap = ceil(size * threshold - _FLOAT_TOLERANCE).cast("int")
    suffix_length = when(first_pos == second_pos, 0).otherwise(size - second_pos - 1)
    return (
        sets.withColumn(
            "other", explode(sequence(lit(0), least(size - 1, size - min_overlap + 1)))
        )
        .withColumn("one", explode(sequence(lit(0), second_pos)))
        .filter(
            when(first_pos == second_pos, 1).otherwise(2) + suffix_length >= min_overlap
        )
        .select(
            "is_target",
            "first",
            array_distinct(
                array(ordered_items[first_pos], ordered_items[second_pos])
            ).alias("signature"),
            size.alias("size"),
            F.slice(ordered_items, second_pos + 2, suffix_length).alias("rest"),
        )
    )


def _best_match_per_suffix(
    suffixes: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return the best target for each query suffix.

    An overlap that starts before the signature is undercounted here, but counted exactly under its earliest signature.
    """
    queries = suffixes.filter("NOT is_target").select(*_SUFFIX_KEY)
    targets = suffixes.filter("is_target").selectExpr(
        "signature", "size AS their_size", "rest AS their_rest", "partner"
    )
    total_size = col("size") + col("their_size")
    signature_size = F.size("signature")
    can_meet_threshold = signature_size + least(
        F.size("rest"), F.size("their_rest")
    ) + _FLOAT_TOLERANCE >= total_size * threshold / (1 + threshold)
    overlap = signature_size + F.size(array_intersect("rest", "their_rest"))
    candidate_pairs = tiled_join(queries, targets, "signature", tile_rows)
    scored_pairs = candidate_pairs.withColumn(
        "similarity", when(can_meet_threshold, overlap / (total_size - overlap))
    )
    return _select_best_match(
        scored_pairs.filter(col("similarity") >= threshold), _SUFFIX_KEY
    )


def _select_best_match(candidates: DataFrame, key_columns: list[str]) -> DataFrame:
    best_match = stable_max_by("partner", "similarity").alias("partner")
    return candidates.groupBy(*key_columns).agg(
        best_match, F.max("similarity").alias("similarity")
    )
