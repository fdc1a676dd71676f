"""Tests for exact deduplication against a plain Python group-by."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from contactlake.llm import queries, sql
from contactlake.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    sha256,
)
from tests.llm.support import (
    ascii_lower,
    assert_clashing_columns_intact,
    assert_matches_sql,
    documents,
    with_clashing_columns,
)
from tests.support import get_executed_plan, rows


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 2], ids=["sha256", "colliding"]
)
def test_groups_by_full_text_despite_hash_collisions(spark, digest):
    rng, long_text = random.Random(0), "x" * 300_000
    pool = [
        None,
        "",
        " ",
        "Cat",
        "cAT",
        "cat ",
        "École",
        "école",
        "İ",
        "i",
        "K",
        "k",
        *["hot"] * 8,
    ]
    records = list(
        enumerate(
            [
                *rng.choices(pool, k=300),
                long_text + "A",
                long_text + "a",
                long_text + "b",
            ],
            -5,
        )
    )
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[ascii_lower(text)].append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]
    docs = with_clashing_columns(documents(spark, records, partitions=7))
    assert rows(
        mark_exact_duplicates(docs, digest=digest, partitions_per_salt=2).drop("digest")
    ) == sorted(expected)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b")],
        partitions=6,
    )
    assert rows(mark_exact_duplicates(docs, partitions_per_salt=1).drop("digest")) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 1, 4, False),
        (1, 1, 4, False),
        (1, 1, 4, False),
        (1, 1, 4, True),
    ]


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    records = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "b"),
        (3, "B"),
        (4, ""),
        (5, None),
        (None, "c"),
        (None, "C"),
        (6, "d"),
    ]
    deduplicated = drop_exact_duplicates(
        with_clashing_columns(documents(spark, records))
    )
    assert rows(deduplicated, "doc_id", "text") == [
        (None, "c"),
        (2, "A"),
        (3, "B"),
        (5, None),
        (6, "d"),
    ]
    assert_clashing_columns_intact(deduplicated)


def test_digest_is_computed_on_normalized_text(spark):
    [(digest,)] = rows(mark_exact_duplicates(documents(spark, [(1, "ÉA")])), "digest")
    assert digest == hashlib.sha256("Éa".encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert not rows(mark_exact_duplicates(documents(spark, [])))
    assert not rows(drop_exact_duplicates(documents(spark, [])))


def test_query_matches_sql_with_single_scan_and_no_python_udfs(spark, sample_dir):
    result = queries.exact_copies(spark, sample_dir("sf0.01"))
    assert_matches_sql(result, sql.EXACT_COPIES_SQL, sample_dir("sf0.01"))
    plan = get_executed_plan(result)
    assert plan.count("FileScan") == 1 and not re.search("Python|Arrow|Pandas", plan)
