"""Traverse parent-child hierarchies of any depth, including cycles, using pointer doubling.

Each step doubles the distance a node's pointer spans, so a chain of n edges takes about log2(n) joins and never builds
ancestor or descendant lists. `nodes` has one row per `node`; a node whose `parent` is null or unknown is a root.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    struct,
    try_add,
    try_sum,
    when,
    zeroifnull,
)

from contactlake.operators.joins import flag_key_exists, join_lookup
from contactlake.sources.scratch import LoopState, materialize


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return each `node` with its `root` and `depth`, both null if its parent chain leads into a cycle."""
    is_root = col("jump").isNull()
    initial_state = _init_pointers(nodes).select(
        "node",
        coalesce("jump", "node").alias("jump"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("done"),
    )
    loop = LoopState("roots")
    state = loop.store(initial_state)
    prev_pending_count = None
    # Depths are contiguous, so once an iteration resolves no nodes, the remaining ones can never reach a root.
    while (pending_count := state.filter("NOT done").count()) not in (
        0,
        prev_pending_count,
    ):
        ancestors = state.toDF("jump", "next_jump", "next_depth", "done")
        next_state = join_lookup(state.drop("done"), ancestors, "jump").select(
            "node",
            col("next_jump").alias("jump"),
            (col("depth") + col("next_depth")).alias("depth"),
            "done",
        )
        state = loop.store(next_state)
        prev_pending_count = pending_count
    done = col("done")
    return state.select(
        "node",
        when(done, col("jump")).alias("root"),
        when(done, col("depth")).alias("depth"),
    )


def subtree_totals(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum the weight columns over each `node` and all of its descendants, counting each node once.

    When pointers span k edges, a node's totals cover descendants fewer than k edges away; adding the totals of the
    nodes that point to it doubles that range. Eventually only nodes on cycles remain pointer targets. Each cycle is
    identified by its minimum node, and its members share the totals of all nodes that lead into it.
    """
    initial_state = materialize(
        _init_pointers(nodes).withColumn("lowest", col("node")), "totals"
    )
    loop = LoopState("totals")
    state = initial_state
    prev_target_count = None
    while True:
        state = loop.store(_pointer_jump_step(state, weights))
        progress = state.agg(
            count("jump"), count_if("is_target"), count_if("relabelled")
        )
        pointer_count, target_count, relabelled_count = progress.first()
        if pointer_count == 0:
            return state.select("node", *weights)
        if target_count == prev_target_count and relabelled_count == 0:
            return _propagate_cycle_totals(state, initial_state, weights)
        prev_target_count = target_count


def _init_pointers(nodes: DataFrame) -> DataFrame:
    """Replace `parent` with a `jump` pointer, which is null if the parent does not exist."""
    flagged = flag_key_exists(
        nodes, nodes.select(col("node").alias("parent")), "has_parent"
    )
    return flagged.withColumn("jump", when(col("has_parent"), col("parent"))).drop(
        "parent", "has_parent"
    )


def _pointer_jump_step(state: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Run one pointer-doubling step. `lowest` tracks the minimum node on the path to `jump`."""
    ancestors = state.select("node", "jump", "lowest").toDF(
        "jump", "next_jump", "next_lowest"
    )
    # Totals on a cycle are overcounted and replaced later, so an overflow there must not raise.
    sums = struct(*(try_sum(weight).alias(weight) for weight in weights))
    descendant_totals = state.groupBy("jump").agg(sums).toDF("node", "below")
    is_target = col("below").isNotNull()
    return join_lookup(
        join_lookup(state, ancestors, "jump", "left"), descendant_totals, "node", "left"
    ).select(
        "node",
        col("next_jump").alias("jump"),
        least("lowest", "next_lowest").alias("lowest"),
        is_target.alias("is_target"),
        (is_target & (col("next_lowest") < col("lowest"))).alias("relabelled"),
        *(
            try_add(weight, zeroifnull(col("below")[weight])).alias(weight)
            for weight in weights
        ),
    )


def _propagate_cycle_totals(
    state: DataFrame, initial_state: DataFrame, weights: Sequence[str]
) -> DataFrame:
    cycle_members = state.filter("is_target").select("node", "lowest")
    upstream_nodes = join_lookup(
        state.select("node", "jump"), cycle_members.toDF("jump", "lowest"), "jump"
    )
    sums = [F.sum(weight).alias(weight) for weight in weights]
    cycle_totals = (
        upstream_nodes.join(initial_state.select("node", *weights), "node")
        .groupBy("lowest")
        .agg(*sums)
    )
    member_totals = join_lookup(cycle_members, cycle_totals, "lowest").drop("lowest")
    return (
        state.filter("NOT is_target")
        .select("node", *weights)
        .unionByName(member_totals)
    )
