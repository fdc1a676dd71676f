"""Tests for vantage-point tree search against a brute-force reference."""

import math
from functools import reduce

import numpy as np
import pytest

from contactlake.llm import queries
from contactlake.llm.neighbours import build_index, compute_recall, search_index
from contactlake.llm.vantage_tree import TreeSearch, build_tree
from contactlake.sources.tables import create_inline_table
from tests.llm.support import with_clashing_columns
from tests.support import rows

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def create_vectors_df(spark, records):
    return create_inline_table(
        spark, records, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def brute_force_top_k(records, query_records, k):
    def inner_product(left, right):
        return reduce(
            lambda acc, pair: acc + pair[0] * pair[1],
            zip(left, right, strict=True),
            0.0,
        )

    for query_id, query in query_records:
        scored = sorted(
            (-inner_product(query, vector), vec_id)
            for vec_id, vector in records
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("dimensions", [1, 3, 24])
def test_pruning_factor_one_is_exact_with_skewed_norms_and_duplicate_vectors(
    spark, dimensions
):
    rng = np.random.default_rng(dimensions)
    matrix = rng.normal(size=(600, dimensions)) * rng.lognormal(size=(600, 1))
    matrix[::3] = 5 * matrix[0]
    records = list(enumerate(matrix.tolist(), -100))
    index = build_index(create_vectors_df(spark, records), shard_rows=250, leaf_size=8)
    result = search_index(
        index,
        create_vectors_df(spark, records[::20]),
        k=7,
        pruning_factor=1,
        block_rows=12,
    )
    assert rows(result) == list(brute_force_top_k(records, records[::20], 7))


def test_larger_pruning_factor_trades_recall_for_fewer_comparisons():
    rng = np.random.default_rng(0)
    ids = np.arange(8000)
    matrix = rng.normal(size=(len(ids), 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    tree = build_tree(ids, matrix, leaf_size=16)
    exact, approximate = (
        TreeSearch(tree, ids[:100], matrix[:100], 10, factor) for factor in (1, 2)
    )
    assert (
        exact.comparisons < 100 * len(ids) / 3
        and approximate.comparisons < 0.6 * exact.comparisons
    )
    assert (
        0.9
        <= (exact.ids[:, :, None] == approximate.ids[:, None]).any(axis=2).mean()
        < 1
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    records = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [1.0] * 3),
        (None, [1.0, 1.0]),
    ]
    vectors = with_clashing_columns(
        create_vectors_df(spark, [*records, *enumerate(invalid_vectors, 10)])
    )
    assert rows(search_index(build_index(vectors), vectors, k=5)) == [
        (1, 1, 2, -2.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
    ]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    nonempty_df = create_vectors_df(spark, [(1, [1.0])])
    assert not rows(search_index(build_index(empty_df), nonempty_df, k=1))
    assert not rows(search_index(build_index(nonempty_df), empty_df, k=1))


def test_query_meets_recall_target_with_exact_scores(spark, sample_dir):
    records = rows(
        spark.read.parquet(f"{sample_dir('sf0.01')}/embeddings.parquet"),
        "vec_id",
        "embedding",
    )
    ground_truth = list(
        brute_force_top_k(
            records, [record for record in records if record[0] % 20 == 0], 20
        )
    )
    result = queries.nearest_vectors(spark, sample_dir("sf0.01"))
    assert (
        compute_recall(result, create_inline_table(spark, ground_truth, RESULT_SCHEMA))
        >= 0.9
    )
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in ground_truth
    }
    assert all(
        expected_scores.get((query_id, vec_id), score) == score
        for query_id, _, vec_id, score in rows(result)
    )
