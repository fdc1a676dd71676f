"""Tests for source mixing against a sequential earliest-deadline-first reference scheduler."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from contactlake.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    build_pfair_cycle,
    compute_tempered_weights,
)
from contactlake.sources.tables import create_inline_table
from tests.llm.support import assert_clashing_columns_intact, with_clashing_columns
from tests.support import get_executed_plan, rows


def corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return create_inline_table(
        spark, enumerate(sources), "doc_id bigint, source string"
    ).repartition(4)


def earliest_deadline_first(slot_counts):
    shares = [Fraction(count, sum(slot_counts)) for count in slot_counts]
    served = Counter()
    schedule = []
    for slot in range(sum(slot_counts)):
        released = [
            lane
            for lane, share in enumerate(shares)
            if share and math.floor(served[lane] / share) <= slot
        ]
        schedule.append(
            min(released, key=lambda lane: math.ceil((served[lane] + 1) / shares[lane]))
        )
        served[schedule[-1]] += 1
    return schedule


@pytest.mark.parametrize(
    "turns", [[1], [0, 3, 2], [50, *[1] * 50], [97, 31, 29, 7, 0, 2, 1]]
)
def test_pfair_cycle_matches_earliest_deadline_first(spark, turns):
    assert rows(build_pfair_cycle(spark, turns), "phase", "lane") == list(
        enumerate(earliest_deadline_first(turns))
    )


@pytest.mark.parametrize(
    "turns",
    [
        [9001, 2003, 997, 3, 1, 1],
        [2**n for n in range(12)],
        [900 // n for n in range(1, 60)] + [1, 2, 3, 5],
    ],
)
def test_multi_segment_pfair_cycle_matches_earliest_deadline_first(spark, turns):
    assert rows(build_pfair_cycle(spark, turns), "phase", "lane") == list(
        enumerate(earliest_deadline_first(turns))
    )


@pytest.mark.parametrize("block_size", [1, 4])
def test_every_prefix_is_within_one_block_of_target_weights(spark, block_size):
    weights = {"web": 0.55, "code": 0.15, "books": 0.15, "news": 0.15}
    source_sizes = {"web": 900, "code": 63, "books": 200, "news": 100}
    scheduled = (
        mix_sources(corpus(spark, source_sizes), weights, block_size)
        .orderBy("position")
        .collect()
    )
    assert sorted(row.doc_id for row in scheduled) == list(
        range(sum(source_sizes.values()))
    )
    assert all(row.release <= row.slot < row.deadline for row in scheduled)
    mixed_rows = [row for row in scheduled if row.in_mix]
    doc_counts = Counter()
    for position, row in enumerate(mixed_rows):
        doc_counts[row.source] += 1
        assert row.position == position and row.target_weight == weights[row.source]
        assert all(
            abs(doc_counts[source] - share * (position + 1)) < block_size
            for source, share in weights.items()
        )
    assert doc_counts["code"] == 63 - 63 % block_size


def test_supports_weighting_by_token_count(spark):
    rng = random.Random(0)
    max_tokens = {"books": 400, "posts": 20}
    block_size = 500
    sources = ["books"] * 100 + ["posts"] * 1000
    records = [
        (doc_id, source, rng.randint(1, max_tokens[source]))
        for doc_id, source in enumerate(sources)
    ]
    records += [(-1, "posts", None), (-2, "posts", 0)]
    docs = create_inline_table(
        spark, records, "doc_id bigint, source string, tokens int"
    ).repartition(4)
    scheduled = mix_sources(
        docs, {"books": 1, "posts": 1}, block_size, size_column="tokens"
    )
    token_counts = Counter()
    mixed_rows = rows(scheduled.where("in_mix"), "position", "source", "tokens")
    for _, source, tokens in mixed_rows:
        token_counts[source] += tokens or 1
        assert abs(token_counts[source] - token_counts.total() / 2) < block_size + max(
            max_tokens.values()
        )
    available_tokens = dict(
        compute_tempered_weights(docs, exponent=1, size_column="tokens").collect()
    )
    assert (
        available_tokens["posts"] - block_size
        < token_counts["posts"]
        <= available_tokens["posts"]
    )
    assert len({position for position, _, _ in mixed_rows}) == len(mixed_rows)


def test_order_is_independent_of_partitioning_and_uses_no_python_udfs(spark, configure):
    docs = corpus(spark, {"a": 60, "b": 30})
    weights = {"a": 2, "b": 1}
    expected = rows(mix_sources(docs, weights))
    configure({"spark.sql.shuffle.partitions": "9"})
    result = mix_sources(docs.repartition(2), weights)
    assert rows(result) == expected
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_executed_plan(result))


def test_handles_duplicates_nulls_and_unweighted_sources(spark):
    records = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "unnamed"), (4, "off")]
    docs = with_clashing_columns(
        create_inline_table(spark, records, "doc_id bigint, source string")
    )
    scheduled = mix_sources(docs, {"a": 1, "off": 0, OTHER_SOURCES: 1})
    assert rows(scheduled, "position", "in_mix") == [
        (None, False),
        *((n, True) for n in range(4)),
        (5, False),
    ]
    assert_clashing_columns_intact(scheduled)


def test_mix_ends_at_first_slot_of_missing_source(spark):
    assert rows(
        mix_sources(corpus(spark, {"a": 3}), {"a": 1, "b": 1}), "slot", "in_mix"
    ) == [
        (0, True),
        (2, False),
        (4, False),
    ]


def test_tempering_downsamples_dominant_source_and_preserves_small_sources(spark):
    docs = corpus(spark, {"hot": 400, "plain": 80, "x": 7, "y": 7, None: 6})
    assert dict(compute_tempered_weights(docs).collect()) == {
        "hot": 200,
        "plain": 80,
        "x": 7,
        "y": 7,
        OTHER_SOURCES: 6,
    }
    small_sources = {"plain": 9_989, "x": 7, "y": 3, None: 1}
    assert dict(
        compute_tempered_weights(
            corpus(spark, {"hot": 40_000, **small_sources})
        ).collect()
    ) == {"hot": 20_000, **small_sources}


def test_empty_input_returns_no_rows(spark):
    assert not rows(
        mix_sources(corpus(spark, {}), compute_tempered_weights(corpus(spark, {})))
    )


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": 1, "b": 0.000001}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(corpus(spark, {"a": 1}), weights)
