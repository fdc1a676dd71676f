"""Tests for source scheduling on corpora with many small or rare sources."""

import math
from collections import Counter

import pytest

from contactlake.llm import queries
from contactlake.sources.tables import create_inline_table


@pytest.mark.parametrize(
    "sizes",
    [
        {"hot": 9000} | {f"site{n}": 1 + n % 3 for n in range(6000)},
        {"web": 9000, "code": 8000, "rare": 1, None: 2},
    ],
    ids=["thousands of sources", "rare sources"],
)
def test_each_source_is_scheduled_by_its_target_weight(spark, tmp_path, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs_df = create_inline_table(
        spark, enumerate(sources), "doc_id bigint, source string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    mean_size = len(sources) / len(sizes)
    quotas = {
        source: min(size, math.ceil(math.sqrt(mean_size * size)))
        for source, size in sizes.items()
    }
    total_quota = sum(quotas.values())
    scheduled_counts = Counter()

    schedule = (
        queries.source_schedule(spark, str(tmp_path)).orderBy("position").collect()
    )
    assert sorted(row.doc_id for row in schedule) == list(range(len(sources)))
    for row in schedule:
        block = scheduled_counts[row.source]
        quota = quotas[row.source]
        assert (row.block, row.target_weight, row.in_mix) == (
            block,
            quota / total_quota,
            block < quota,
        )
        assert (
            block * total_quota // quota
            == row.release
            <= row.slot
            < row.deadline
            == -(-(block + 1) * total_quota // quota)
        )
        scheduled_counts[row.source] += 1
    assert [row.position for row in schedule if row.in_mix] == list(range(total_quota))
