"""Tests for atomic commits, merges and replacements by key, and scratch storage."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit

from contactlake.sources import warehouse as warehouse_module
from contactlake.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from contactlake.sources.tables import create_inline_table
from tests.support import make_change_record, create_raw_table, rows, measure_shuffle


def store(warehouse, table_name, df):
    with warehouse.transaction() as transaction:
        transaction.replace(table_name, df)


def test_replace_overwrites_schema_and_rows_but_preserves_earlier_snapshots(
    spark, warehouse
):
    store(warehouse, "t", spark.range(2))
    previous_snapshot = warehouse.snapshot()
    store(
        warehouse, "t", warehouse.read("t").select(concat(lit("n"), "id").alias("name"))
    )
    assert rows(warehouse.read("t"), "name") == [("n0",), ("n1",)]
    assert rows(previous_snapshot.read("t")) == [(0,), (1,)]


def test_failed_write_commits_nothing(spark, warehouse):
    store(warehouse, "t", spark.range(1))
    with pytest.raises(PySparkException), warehouse.transaction() as transaction:
        transaction.replace("t", spark.range(5))
        transaction.replace(
            "u", spark.range(0, 4, 1, 4).filter("id < 3 OR raise_error('disk full')")
        )
    assert list(warehouse.snapshot().entries) == ["t"]
    assert rows(warehouse.read("t")) == [(0,)]


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_transaction:
        stale_transaction.replace("t", spark.range(2))
        store(warehouse, "t", spark.range(1))
    assert rows(warehouse.read("t")) == [(0,)]


def test_snapshot_resolves_latest_commit_in_long_history(warehouse):
    for version in range(1, 20):
        with warehouse.transaction():
            pass
        assert warehouse.snapshot().number == version


def test_merge_is_unaffected_by_arrival_order_duplicates_and_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "_MAX_PATCHES", 2)
    rng = random.Random(0)
    ops = ["insert", "update", "delete"]
    changes = [
        make_change_record(
            n, rng.choice(ops), rng.randrange(4), id=rng.randrange(12), title=str(n)
        )
        for n in range(40)
    ]
    initial_rows = [(key, title) for key in range(6, 15) for title in ("old", "older")]
    store(
        warehouse,
        "t",
        create_inline_table(spark, initial_rows, "id bigint, title string"),
    )
    shuffled_changes = rng.sample(changes * 2, 80)
    for batch in range(8):
        with warehouse.transaction() as transaction:
            transaction.merge(
                "t",
                create_raw_table(spark, "contact_changes", shuffled_changes[batch::8]),
                ["id"],
            )
            if batch in (3, 4):
                transaction.compact("t")
    latest_by_id = {
        record["id"]: record
        for record in sorted(changes, key=lambda record: record["changed_at"])
    }
    expected = [
        (key, record["title"])
        for key, record in latest_by_id.items()
        if record["op"] != "delete"
    ]
    assert rows(warehouse.read("t")) == sorted(
        expected + [row for row in initial_rows if row[0] not in latest_by_id]
    )


def test_replace_keys_overwrites_all_rows_for_given_keys(spark, warehouse):
    def create_df(*records):
        return create_inline_table(spark, records, "key bigint, value string")

    store(
        warehouse, "t", create_df((None, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "a"))
    )
    for keys, replacement_df in (
        ([None, 1, 2], create_df((1, "c"), (2, "c"))),
        ([1], create_df((1, "d"), (1, "d"))),
    ):
        with warehouse.transaction() as transaction:
            transaction.replace_keys(
                "t", create_inline_table(spark, zip(keys), "key bigint"), replacement_df
            )
    assert rows(warehouse.read("t")) == [(1, "d"), (1, "d"), (2, "c"), (3, "a")]


def test_large_table_compaction_shuffles_only_keys(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def create_df(step):
        text_expr = f"array_join(transform(sequence(1, 40), part -> sha2(concat_ws(':', id, part, {step}), 512)), '')"
        return spark.range(0, 6000, step, 2).selectExpr(
            "nullif(id DIV 2, 3) AS key", f"{text_expr} AS text"
        )

    store(warehouse, "t", create_df(1))
    expected = rows(create_df(1))
    with warehouse.transaction() as transaction:
        for patch_df in (create_df(3), create_df(5)):
            transaction.replace_keys("t", patch_df.select("key"), patch_df)
            replacements = dict(rows(patch_df))
            expected = [row for row in expected if row[0] not in replacements] + list(
                replacements.items()
            )
        assert measure_shuffle(spark, lambda: transaction.compact("t")).size < 1_000_000
    assert Counter(rows(warehouse.read("t"))) == Counter(expected)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [file_uri] = materialize(spark.range(1).coalesce(1)).inputFiles()
        scratch_file = Path(file_uri.removeprefix("file://"))
        assert (
            scratch_file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
            and scratch_file.exists()
        )
    assert not scratch_file.exists() and outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_path(cluster_session, "anything")
