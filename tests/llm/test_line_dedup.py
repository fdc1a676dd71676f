"""Tests for line deduplication against a dict-based reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest

from contactlake.llm import queries, sql
from contactlake.llm.line_dedup import drop_repeated_lines
from contactlake.llm.perfect_hash import PerfectHash
from tests.llm.support import (
    ascii_lower,
    assert_clashing_columns_intact,
    assert_matches_sql,
    documents,
    with_clashing_columns,
)
from tests.support import get_executed_plan, rows

BROADCAST_AND_SHUFFLE = pytest.mark.parametrize(
    "broadcast_keys", [1000, -1], ids=["in_place", "at_shards"]
)
NOTICE = "All rights are reserved."


def deduplicate_lines_reference(records):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in records}
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("size", [0, 1, 2, 33, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 1 << 64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    levels = PerfectHash.build(keys).levels
    assert sorted(PerfectHash(levels).slots(keys)) == list(range(size))
    assert 8 * sum(map(len, levels)) <= 4 * size + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@BROADCAST_AND_SHUFFLE
def test_line_dedup_matches_reference(spark, broadcast_keys):
    rng = random.Random(1)
    pool = [f"line number {number} of the pool" for number in range(300)]
    pool += [
        "",
        "short",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        NOTICE,
        f"\t{NOTICE.upper()} \r",
        f"\xa0{NOTICE}",
    ] * 15
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(12))) for _ in range(150)]
    records = list(
        enumerate(
            ["\n".join(["x" * 100_000, *[NOTICE] * 5000]), None, "", "\n", *texts], -3
        )
    )
    cleaned = drop_repeated_lines(
        documents(spark, records), shard_keys=32, broadcast_keys=broadcast_keys
    )
    assert rows(cleaned) == sorted(deduplicate_lines_reference(records))


@BROADCAST_AND_SHUFFLE
def test_duplicate_rows_are_counted_and_null_ids_rank_lowest(spark, broadcast_keys):
    docs = documents(
        spark, [(None, NOTICE), (None, f"own\n{NOTICE}"), (5, NOTICE), (5, NOTICE)]
    )
    cleaned = drop_repeated_lines(
        with_clashing_columns(docs), min_documents=4, broadcast_keys=broadcast_keys
    )
    assert rows(cleaned, "doc_id", "text") == [
        (None, ""),
        (None, "own"),
        (5, NOTICE),
        (5, NOTICE),
    ]
    assert_clashing_columns_intact(cleaned)


@BROADCAST_AND_SHUFFLE
@pytest.mark.parametrize(
    "records", [[], [(1, f"{NOTICE}\n" * 3)]], ids=["empty", "alone"]
)
def test_text_is_unchanged_without_cross_document_duplicates(
    spark, records, broadcast_keys
):
    cleaned = drop_repeated_lines(
        documents(spark, records), broadcast_keys=broadcast_keys
    )
    assert rows(cleaned, "doc_id", "text") == records


def test_query_matches_sql_without_shuffling_text(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir("sf0.01"))
    assert_matches_sql(result, sql.DEDUPLICATED_LINES_SQL, sample_dir("sf0.01"))
    assert "Exchange" not in get_executed_plan(result)
