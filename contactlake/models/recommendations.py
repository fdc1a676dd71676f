"""Recommend technologies that a place is likely to use or adopt, beyond those already observed there."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    reverse,
    sequence,
    sqrt,
)

from contactlake.models.holdout import is_held_out
from contactlake.operators.grouping import count_rows
from contactlake.operators.itemsets import frequent_itemsets
from contactlake.operators.joins import join_lookup, union_all
from contactlake.operators.ordering import (
    aggregate_preceding,
    assign_range_blocks,
    top_per_group,
)
from contactlake.sources.scratch import materialize

# Association rule thresholds: the pair's support, the z-score of its co-occurrence count relative to chance, and
# the gain in the probability of one technology given the other.
_MIN_PAIR_SHARE, _MIN_PAIR_COUNT = 0.0005, 4
_MIN_Z_SCORE = 4.0
_MIN_GAIN = 0.02


def hold_out_last_technology(technologies: DataFrame) -> DataFrame:
    """Remove the last-listed technology of each held-out place that has several, for leave-one-out evaluation."""
    last_rows = (
        technologies.filter(is_held_out("place_id"))
        .groupBy("place_id")
        .agg(F.max("row_no").alias("row_no"), count("*").alias("size"))
        .filter("size > 1")
    )
    return join_lookup(
        technologies, last_rows.drop("size"), ["place_id", "row_no"], "anti"
    )


def recommend_technologies(technologies: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most likely technologies that each place does not have, ranked by `suggestion_rank`.

    A technology's score is its share of all places plus the association gain from each technology the place already
    has. Without a gain, only the most popular technologies can reach the top `k`, so the result is exact even though
    few candidates are scored.
    """
    observed = materialize(technologies.select("place_id", "technology"), "seen")
    stack_sizes = count_rows(observed, ["place_id"], "size")
    popularity = _rank_by_popularity(observed)
    user_counts = popularity.select("technology", "users")
    rule_candidates = join_lookup(
        observed.toDF("place_id", "given"),
        _compute_associations(observed, user_counts),
        "given",
    )
    candidates = union_all(
        [
            rule_candidates.selectExpr(
                "place_id", "technology", "gain", "false AS is_seen"
            ),
            _get_popular_candidates(stack_sizes, popularity, k).selectExpr(
                "place_id", "technology", "0 AS gain", "false AS is_seen"
            ),
            observed.selectExpr(
                "place_id", "technology", "0 AS gain", "true AS is_seen"
            ),
        ]
    )
    gains = candidates.groupBy("place_id", "technology").agg(
        F.sum("gain").alias("gain"), bool_or("is_seen").alias("is_seen")
    )
    score = F.round(col("users") / stack_sizes.count() + col("gain"), 12)
    scored = join_lookup(
        gains.filter("NOT is_seen"), user_counts, "technology"
    ).withColumn("score", score)
    top_k = top_per_group(
        scored, ["place_id"], [desc("score"), "technology"], k, "suggestion_rank"
    )
    return top_k.select("place_id", "suggestion_rank", "technology")


def _rank_by_popularity(observed: DataFrame) -> DataFrame:
    """Return each technology's `users` count and its zero-based `position` in descending order of that count."""
    sort_keys = ["fewer_users", "technology"]
    user_counts = count_rows(observed, ["technology"], "users").withColumn(
        "fewer_users", -col("users")
    )
    ranked = aggregate_preceding(
        assign_range_blocks(user_counts, sort_keys),
        [],
        sort_keys,
        {"position": ("sum", lit(1))},
    )
    return materialize(ranked.select("position", "technology", "users"), "charts")


def _get_popular_candidates(
    stack_sizes: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return enough of the most popular technologies per place to leave `k` after excluding those it already has."""
    # Repartition explicitly: AQE would coalesce these narrow rows into few tasks, ignoring the explode that follows.
    places = stack_sizes.repartition(
        stack_sizes.sparkSession.sparkContext.defaultParallelism, "place_id"
    )
    position = explode(sequence(lit(0), col("size") + k - 1)).alias("position")
    return join_lookup(places.select("place_id", position), popularity, "position")


def _compute_associations(observed: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Return significant association rules, with the `gain` in a technology's probability from a `given` one."""
    pairs = frequent_itemsets(
        observed, "place_id", "technology", _MIN_PAIR_SHARE, _MIN_PAIR_COUNT, max_size=2
    )
    expected_support = col("support") / col("lift")
    excess_support = col("support") - expected_support
    directed_pairs = pairs.filter(
        excess_support > _MIN_Z_SCORE * sqrt(expected_support + 1)
    ).select(
        explode(map_from_arrays("items", reverse("items"))).alias(
            "given", "technology"
        ),
        excess_support.alias("excess"),
    )
    rules = join_lookup(directed_pairs, user_counts.toDF("given", "users"), "given")
    gain = col("excess") / col("users")
    return materialize(
        rules.filter(gain >= _MIN_GAIN).select(
            "given", "technology", gain.alias("gain")
        ),
        "rules",
    )
