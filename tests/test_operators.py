"""Tests comparing the generic operators with brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from contactlake.operators.components import connected_components
from contactlake.operators.distributions import density_curve, exact_summary, histogram
from contactlake.operators.hierarchy import resolve_roots, subtree_totals
from contactlake.operators.itemsets import frequent_itemsets
from contactlake.operators.joins import merge_left
from contactlake.operators.nearest import nearest_neighbours
from contactlake.operators.ordering import (
    BLOCK_COLUMN,
    add_surrogate_id,
    aggregate_preceding,
    assign_range_blocks,
)
from contactlake.operators.similar_sets import find_most_similar
from contactlake.operators.typos import find_one_edit_pairs
from contactlake.sources.tables import create_inline_table
from tests.support import assert_same_rows, get_executed_plan, rows


def test_merge_left_suffixes_duplicate_columns_and_optionally_matches_null_keys(spark):
    left_df = create_inline_table(
        spark, [("k", "a"), (None, "b")], "key string, url string"
    )
    right_df = create_inline_table(
        spark, [(None, "c"), (None, "d")], "key string, url string"
    )
    assert rows(merge_left(left_df, right_df, "key"), "url_x", "url_y") == [
        ("a", None),
        ("b", "c"),
        ("b", "d"),
    ]
    assert rows(
        merge_left(left_df, right_df, "key", nulls_match=False), "url_x", "url_y"
    ) == [("a", None), ("b", None)]


def test_running_aggregates_span_range_blocks_of_skewed_group(spark):
    rng = random.Random(0)
    groups = {
        group: [rng.randrange(100) for _ in range(size)]
        for group, size in ((None, 300), (1, 1), (2, 20))
    }
    records = [
        (group, step, value)
        for group, series in groups.items()
        for step, value in enumerate(series)
    ]
    blocks_df = assign_range_blocks(
        create_inline_table(spark, records, "g int, step int, value int"), ["g", "step"]
    )
    assert blocks_df.filter("g IS NULL").select(BLOCK_COLUMN).distinct().count() == 3
    running_sum_df = aggregate_preceding(
        blocks_df, ["g"], ["step"], {"before": ("sum", col("value"))}
    )
    result_df = aggregate_preceding(
        running_sum_df, ["g"], ["step"], {"after": ("min", col("value"))}, reverse=True
    )
    expected = [
        (g, step, sum(groups[g][:step]), min(groups[g][step + 1 :], default=None))
        for g, step, _ in records
    ]
    assert rows(result_df, "g", "step", "before", "after") == expected


def test_surrogate_ids_are_consecutive_in_sort_order(spark):
    shuffled_df = spark.range(0, 3000, 3).toDF("value").repartition(5)
    assert rows(add_surrogate_id(shuffled_df, order_by=["value"])) == list(
        enumerate(range(0, 3000, 3), 1)
    )


def test_surrogate_ids_preserve_order_when_input_partitions_exceed_shuffle_partitions(
    spark,
):
    assert rows(add_surrogate_id(spark.range(0, 100, 1, 11).toDF("value"))) == list(
        enumerate(range(100), 1)
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "few": [1, 2, 3, 10],
        "one": [5],
        "hot": [7] * 200 + [rng.randrange(-50, 500) for _ in range(402)],
    }
    df = create_inline_table(
        spark,
        [(g, v) for g, series in groups.items() for v in [*series, None]],
        "g string, v bigint",
    )
    quantiles = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    expected = [
        (g, *np.quantile(series, list(quantiles.values())).tolist())
        for g, series in groups.items()
    ]
    assert_same_rows(
        rows(exact_summary(df, ["g"], "v", quantiles), "g", *quantiles), expected
    )


@pytest.mark.parametrize(
    ("numbers", "data_type", "expected"),
    [
        ([0, 2**60 - 1, 2**60, 3 * 2**60], "bigint", [2, 1, 1]),
        ([-(2**63), 2**63 - 1], "bigint", [1, 0, 1]),
        ([4, 4, None], "bigint", [0, 2, 0]),
        ([0.0, 0.5, 1.5], "double", [1, 1, 1]),
    ],
)
def test_histogram_bin_edges(spark, numbers, data_type, expected):
    bins_df = histogram(
        create_inline_table(spark, zip(numbers), f"v {data_type}"), "v", bins=3
    )
    assert rows(bins_df, "bin_no", "row_count") == list(enumerate(expected, 1))


def test_density_is_zero_far_from_all_samples(spark):
    samples = np.array([*range(5000), 10**7], dtype=float)
    bandwidth = samples.std(ddof=1) * len(samples) ** -0.2
    grid = np.linspace(0, 10**7, 200)
    kernels = np.exp(-(((grid[:, None] - samples) / bandwidth) ** 2) / 2)
    expected = kernels.mean(axis=1) / bandwidth / math.sqrt(math.tau)
    density_df = density_curve(
        create_inline_table(spark, zip(samples), "v double"), "v"
    )
    assert (expected < 1e-200).any()
    expected[expected < 1e-200] = 0
    assert_same_rows(
        rows(density_df, "point_no", "density"), enumerate(expected.tolist(), 1)
    )


def test_hierarchy_operators_handle_long_chains_and_cycles(spark):
    rng = random.Random(0)
    id_ranges = (range(100, 140), range(300, 321), range(200, 218))
    chain, cycle, tail = (rng.sample(id_range, len(id_range)) for id_range in id_ranges)
    parents = dict(
        [
            *zip(chain, [None, *chain]),
            *zip(cycle, cycle[1:] + cycle[:1]),
            *zip(tail, [cycle[0], *tail]),
        ]
    )
    parents |= {node: rng.randrange(45) for node in range(40)} | {
        50: 50,
        51: 50,
        52: 53,
        53: 52,
    }

    def get_ancestor_path(node):
        visited = [node]
        while parents[visited[-1]] in parents and parents[visited[-1]] not in visited:
            visited.append(parents[visited[-1]])
        return visited

    paths = {node: get_ancestor_path(node) for node in parents}
    nodes_df = create_inline_table(spark, parents.items(), "node bigint, parent bigint")
    expected_roots = [
        (n, None, None) if parents[p[-1]] in parents else (n, p[-1], len(p) - 1)
        for n, p in paths.items()
    ]
    assert_same_rows(rows(resolve_roots(nodes_df)), expected_roots)
    expected_totals = [
        (node, sum(member for member in paths if node in paths[member]))
        for node in parents
    ]
    assert_same_rows(
        rows(subtree_totals(nodes_df.withColumn("weight", col("node")), ["weight"])),
        expected_totals,
    )


def test_connected_components_on_shuffled_chain_star_and_random_graph(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(500, 550)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(80), rng.randrange(80)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert rows(
        connected_components(create_inline_table(spark, edges, "a bigint, b bigint"))
    ) == sorted(expected)


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(0)
    records = sorted(
        {
            (rng.randrange(2), "".join(rng.choices("ab😀", k=rng.randint(1, 5))))
            for _ in range(250)
        }
    )

    def is_one_edit(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    expected = [
        (g, a, b)
        for (g, a), (h, b) in combinations(records, 2)
        if g == h and is_one_edit(a, b)
    ]
    pairs_df = find_one_edit_pairs(
        create_inline_table(spark, records, "g int, text string"), ["g"], "text"
    )
    assert (
        rows(pairs_df.select("a.g", "a.text", "b.text").toDF("g", "a", "b")) == expected
    )


def test_nearest_neighbours_handle_poles_antimeridian_and_dense_cluster(spark):
    rng = random.Random(0)

    def generate_coordinates(count):
        cluster = [
            (39 + rng.gauss(0, 0.01), -98 + rng.gauss(0, 0.01)) for _ in range(count)
        ]
        return (
            cluster
            + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)]
            + [(0.0, 0.0)] * 5
        )

    def great_circle_km(a, b):
        (lat_a, long_a), (lat_b, long_b) = np.radians([a, b])
        cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
            lat_b
        ) * math.cos(long_a - long_b)
        return 6371 * math.acos(min(cosine, 1))

    points = generate_coordinates(60) + [(90.0, 10.0), (10.0, 179.99), (-40.0, 20.0)]
    targets = generate_coordinates(80) + [
        (89.9, -170.0),
        (10.0, -179.99),
        (-40.0, 20.5),
        (-40.0, 19.5),
    ]
    datasets = [
        [(key, *coords) for key, coords in enumerate(side)]
        for side in (points, targets)
    ]
    schema = "key int, lat double, long double"
    result_df = nearest_neighbours(
        *(create_inline_table(spark, side, schema) for side in datasets),
        "key",
        cell_size=4,
    )
    expected = [
        min(
            (round(great_circle_km(point, target), 7), key)
            for key, target in enumerate(targets)
        )
        for point in points
    ]
    assert rows(result_df) == [
        (key, nearest, pytest.approx(km, abs=1e-3))
        for key, (km, nearest) in enumerate(expected)
    ]


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(0)
    baskets = [list(range(30))] * 4 + [
        sorted(rng.sample(range(25, 35), rng.randint(1, 6))) for _ in range(96)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(basket, size)
    )
    expected = [
        (
            list(items),
            count,
            count / 100 / math.prod(counts[item,] / 100 for item in items),
        )
        for items, count in counts.items()
        if len(items) > 1 and count >= 4
    ]
    records = [(key, item) for key, basket in enumerate(baskets) for item in basket]
    df = create_inline_table(spark, records, "key int, item int")
    assert_same_rows(
        rows(frequent_itemsets(df, "key", "item", 0.04, 3, max_size=3)), expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_most_similar_set_matches_brute_force_across_set_sizes(spark, threshold):
    rng = random.Random(0)
    small_sets = [set(rng.sample(range(14), rng.randint(1, 8))) for _ in range(300)]
    base_sets = [rng.sample(range(100, 400), rng.randint(9, 40)) for _ in range(40)]
    # About a third of the large sets are variants of the same base set.
    sampled_bases = [
        rng.choice([base_sets[0], rng.choice(base_sets), rng.choice(base_sets)])
        for _ in range(450)
    ]
    large_sets = [
        {item for item in base if rng.random() < 0.88}
        | set(rng.sample(range(100, 400), 2))
        for base in sampled_bases
    ]
    sets = dict(enumerate(small_sets + large_sets))
    targets = set(rng.sample(list(sets), 250))
    records = [(key, sorted(items), key in targets) for key, items in sets.items()]
    df = create_inline_table(
        spark, records, "key int, items array<int>, is_target boolean"
    )

    def jaccard(left_key, right_key):
        return len(sets[left_key] & sets[right_key]) / len(
            sets[left_key] | sets[right_key]
        )

    best_matches = {
        key: max(sorted(targets), key=lambda target: jaccard(key, target))
        for key in sorted(sets.keys() - targets)
    }
    expected = [
        (*pair, jaccard(*pair))
        for pair in best_matches.items()
        if jaccard(*pair) >= threshold
    ]
    assert rows(find_most_similar(df, threshold, tile_rows=10)) == expected


def test_similar_sets_are_found_among_many_candidates_just_below_threshold(spark):
    unique_items = [range(start, start + 14) for start in range(100, 10_000, 20)]
    # All sets share 20 items (Jaccard similarity 0.42), and each true match shares 8 more (0.7). The distractors are
    # the smallest target sets.
    records = [
        (key, [*range(20), *items], False) for key, items in enumerate(unique_items)
    ]
    records += [
        (1000 + key, [*range(20), *(item + 6 for item in items)], True)
        for key, items in enumerate(unique_items)
    ]
    records += [
        (2000 + key, [*range(-8 * key - 8, -8 * key), *range(20)], True)
        for key in range(50)
    ]
    sets_df = create_inline_table(
        spark, records, "key int, items array<int>, is_target boolean"
    )
    assert rows(find_most_similar(sets_df, 0.5)) == [
        (key, 1000 + key, 0.7) for key in range(len(unique_items))
    ]


def test_similarity_join_does_not_broadcast_small_inputs(spark):
    records = [(key, ["a", "b", f"own{key}"], key < 3) for key in range(6)]
    result_df = find_most_similar(
        create_inline_table(
            spark, records, "key int, items array<string>, is_target boolean"
        ),
        0.5,
    )
    assert "Broadcast" not in get_executed_plan(result_df)
    assert rows(result_df) == [(key, 0, 0.5) for key in (3, 4, 5)]
