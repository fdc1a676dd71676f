"""Cost-based probe allocation: choose which of its segments' inverted lists each set probes.

Each segment has two probe steps: the first finds identical subsets and the second finds subsets one deletion apart.
A step's cost is the total length of the lists it probes. Each set skips the most expensive steps its budget allows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from contactlake.llm.arrays import find_run_boundaries


def allocate_probes(entries: DataFrame, n_groups: int) -> DataFrame:
    """Given shared index entries, return a row for each `list` that an `owner` is indexed in or probes (`is_probe`)."""
    grouped = entries.withColumn(
        "group", pmod(xxhash64("owner"), lit(n_groups))
    ).groupBy("group")
    return grouped.applyInArrow(
        _allocate_group, "owner bigint, list bigint, is_probe boolean"
    )


def choose_segment_steps(
    partition_ids: np.ndarray,
    skip_budget: np.ndarray,
    exact_cost: np.ndarray,
    near_cost: np.ndarray,
) -> np.ndarray:
    """Return the number of probe steps (0 to 2) to run for each segment.

    Segments with the same partition ID may skip `skip_budget` steps in total. The second step cannot run without the
    first, so when it is the cheaper of the two, both are assigned their mean cost.
    """
    mean_cost = (exact_cost + near_cost) / 2
    step_costs = np.column_stack(
        [np.minimum(exact_cost, mean_cost), np.maximum(near_cost, mean_cost)]
    ).ravel()
    segments_by_cost_desc = np.lexsort((-step_costs, np.repeat(partition_ids, 2))) // 2
    boundaries = find_run_boundaries(partition_ids[segments_by_cost_desc])
    rank = np.arange(len(step_costs)) - np.repeat(boundaries[:-1], np.diff(boundaries))
    return np.bincount(
        segments_by_cost_desc[rank >= skip_budget[segments_by_cost_desc]],
        minlength=len(partition_ids),
    )


def _allocate_group(entries: pa.Table) -> pa.Table:
    columns = {name: entries[name].to_numpy() for name in entries.column_names}
    is_deletion = columns["is_deletion"]
    subset_counts = columns["subsets"]
    deletion_counts = columns["deletions"]
    owners, owner_idx = np.unique(columns["owner"], return_inverse=True)
    partition_ids = owner_idx << 8 | columns["band"]
    _, first_idx, segment_idx = np.unique(
        partition_ids << 32 | columns["segment"], return_index=True, return_inverse=True
    )

    exact_cost = np.where(is_deletion, 0, subset_counts - 1)
    near_cost = np.where(is_deletion, subset_counts, deletion_counts)
    segment_costs = (np.bincount(segment_idx, cost) for cost in (exact_cost, near_cost))
    steps = choose_segment_steps(
        partition_ids[first_idx], columns["spare"][first_idx], *segment_costs
    )[segment_idx]
    own_list = np.where(is_deletion, columns["deletion_list"], columns["subset_list"])
    other_list = np.where(is_deletion, columns["subset_list"], columns["deletion_list"])

    exact_mask = (steps >= 1) & (exact_cost > 0)
    near_mask = (steps == 2) & (near_cost > 0)
    assignments = {
        "owner": owners[
            np.concatenate([owner_idx, owner_idx[exact_mask], owner_idx[near_mask]])
        ],
        "list": np.concatenate([own_list, own_list[exact_mask], other_list[near_mask]]),
        "is_probe": np.repeat(
            [False, True], [len(owner_idx), exact_mask.sum() + near_mask.sum()]
        ),
    }
    return (
        pa.table(assignments)
        .group_by(list(assignments), use_threads=False)
        .aggregate([])
    )
