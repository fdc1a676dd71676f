"""Tests for the similarity join, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from contactlake.llm import queries, segment_index, sql
from contactlake.llm.allocation import choose_segment_steps
from contactlake.llm.shingles import Similarity
from contactlake.llm.similarity_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from tests.llm.support import (
    ascii_lower,
    assert_clashing_columns_intact,
    assert_matches_sql,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import rows


def shingle_set(text, width):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_clusters(records, threshold, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in records}
    threshold = Fraction(str(threshold))
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and component[left] != component[right]
            and overlap >= threshold * len(shingles[left] | shingles[right])
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id]) for doc_id in shingles
    )


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


def assign_random_ids(rng, texts):
    return list(
        zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts, strict=True)
    )


@given(
    st.integers(1, 5000),
    st.integers(1, 5000),
    st.sampled_from([0.3, 0.5, 0.8, 0.95, 1]),
)
def test_compatible_set_sizes_share_a_band_with_enough_steps(
    left_size, right_size, threshold
):
    similarity, (small, large) = Similarity.at_least(threshold), sorted(
        (left_size, right_size)
    )
    large = min(large, small * similarity.denominator // similarity.numerator)
    partitions = [
        {part.band: part for part in similarity.partitions(size)}[large.bit_length()]
        for size in (small, large)
    ]
    assert partitions[0].segments == partitions[1].segments
    assert all(
        similarity.max_distance(small, large) < part.steps <= part.segments
        for part in partitions
    )


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=5),
    st.integers(0, 9),
)
def test_allocation_has_required_steps_and_costs_at_most_the_optimum_with_one_extra_step(
    costs, slack
):
    def compute_cost(steps):
        return sum(
            sum(step_costs[:n_steps])
            for step_costs, n_steps in zip(costs, steps, strict=True)
        )

    allocation = choose_segment_steps(
        np.zeros(len(costs), int), np.full(len(costs), slack), *np.array(costs).T
    )
    assert allocation.sum() == max(0, 2 * len(costs) - slack)
    extra_step_allocations = [
        steps
        for steps in product(range(3), repeat=len(costs))
        if sum(steps) == allocation.sum() + 1
    ]
    assert all(
        compute_cost(allocation) <= compute_cost(steps)
        for steps in extra_step_allocations
    )


def test_components_match_brute_force_near_threshold(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n",
        "",
        "One  two",
        "one\tTWO",
        "É b",
        "é b",
        "one\xa0two",
        "a " * 9,
        "a " * 5,
    ]
    shared_prefix = words(rng, 60)
    for size in [*range(5, 40), 66, 67, 68, 69, 130, 133, 260, 900, 20_000]:
        original = words(rng, size)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randrange(2 + size // 30)))
            for _ in range(3)
        ]
        texts += [" ".join(original + words(rng, (size - 4) // 4 + rng.randrange(2)))]
        texts += [" ".join(shared_prefix + words(rng, rng.randrange(4, 30)))]
    records = assign_random_ids(rng, texts)
    assert rows(
        find_similarity_components(documents(spark, records))
    ) == brute_force_clusters(records, 0.8, 5)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_dense_small_sets_requiring_one_deletion_lists_match_brute_force(
    spark, threshold
):
    rng = random.Random(1)
    vocab_size = round(60 - 55 * threshold)
    records = assign_random_ids(
        rng, [" ".join(words(rng, rng.randrange(14), vocab_size)) for _ in range(500)]
    )
    components_df = find_similarity_components(
        documents(spark, records), Similarity.at_least(threshold, width=1)
    )
    assert rows(components_df) == brute_force_clusters(records, threshold, 1)


def test_large_clusters_and_chains_spanning_tiles_and_buckets_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(segment_index, "_BUCKET_ENTRIES", 300)
    rng = random.Random(2)
    original = words(rng, 80)
    chain_words = words(rng, 300)
    texts = []
    texts += [
        " ".join(apply_random_edits(rng, original, rng.randrange(1, 6)))
        for _ in range(250)
    ]
    texts += [
        " ".join(chain_words[start : start + 50]) for start in range(0, 250, 4)
    ] + ["the very same text again"] * 150
    records = assign_random_ids(rng, texts)
    components_df = find_similarity_components(
        documents(spark, records), block_bytes=30_000
    )
    assert rows(components_df) == brute_force_clusters(records, 0.8, 5)


def test_similar_pairs_of_distinct_texts_and_link_counts_match_brute_force(spark):
    rng = random.Random(4)
    original = words(rng, 120)
    chain_words = words(rng, 200)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(5)))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 150, 2)]
    texts += [
        *rng.choices(texts, k=60),
        "One two",
        "one  TWO",
        "one  TWO",
        "alone",
        None,
        "",
        "",
    ]
    records = sorted(assign_random_ids(rng, texts))
    shingles = {doc_id: shingle_set(text, 5) for doc_id, text in records}
    min_id_by_text = {text: doc_id for doc_id, text in reversed(records) if text}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(shingles, 2)
    )
    links = [
        (a, b, overlap, union)
        for a, b, overlap, union in overlaps
        if overlap and 5 * overlap >= 4 * union
    ]
    n_links = Counter(doc_id for link in links for doc_id in link[:2])

    members_df, pairs_df = find_similar_pairs(
        with_clashing_columns(documents(spark, records)), block_bytes=30_000
    )
    assert rows(pairs_df) == [
        link for link in links if set(link[:2]) <= set(min_id_by_text.values())
    ]
    assert rows(members_df) == [
        (doc_id, min_id_by_text.get(text, doc_id), n_links[doc_id])
        for doc_id, text in records
    ]


def test_duplicate_rows_are_linked_and_null_ids_are_not(spark):
    members_df, pairs_df = find_similar_pairs(
        documents(spark, [(1, "a b"), (1, "a b"), (2, "A b"), (None, "a b")])
    )
    assert rows(members_df) == [(None, None, 0), (1, 1, 2), (1, 1, 2), (2, 2, 2)]
    assert rows(pairs_df) == [(1, 2, 1, 1)]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = " ".join(words(random.Random(3), 100))
    records = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (None, text),
        (5, "other"),
        (6, None),
        (7, ""),
        (8, ""),
    ]
    deduped_df = drop_near_duplicates(with_clashing_columns(documents(spark, records)))
    assert rows(deduped_df, "doc_id", "text") == [
        (None, text),
        (3, text),
        (5, "other"),
        (6, None),
        (7, ""),
        (8, ""),
    ]
    assert_clashing_columns_intact(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert not rows(find_similarity_components(documents(spark, [])))
    assert not any(map(rows, find_similar_pairs(documents(spark, []))))


def test_query_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir),
        sql.NEAR_DUPLICATE_GROUPS_SQL,
        data_dir,
    )
