"""Tests that streaming output is unaffected by late data, duplicates and a crash between commit and checkpoint."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from contactlake.sources import files
from contactlake.sources.warehouse import Snapshot
from contactlake.streaming import changes
from contactlake.streaming.ingest import INGESTED_CONTACTS, start_contact_ingest
from contactlake.streaming.runner import StreamSource
from tests.support import START_TIME, make_change_record, land, create_raw_table, rows

CONTACTS = [
    {"id": 1, "place_id": 1},
    {"id": 1, "place_id": 2},
    {"id": 2, "place_id": 1},
]
ENTITIES = [{"place_id": 1}, {"place_id": 2}, {"place_id": 2, "address": "other"}, {}]
PROMOTION = make_change_record(
    5, "update", 1.5, id=1, place_id=2, title="Finance Chief"
)
FEED_FILES = [
    [
        PROMOTION,
        make_change_record(6, "delete", 1.5, id=2),
        make_change_record(3, "insert", 0, id=3, place_id=9, title="Finance Intern"),
    ],
    [
        PROMOTION,
        make_change_record(1, "update", 0, 300, id=2, place_id=1, title="Refinancer"),
        make_change_record(7, "delete", 1.75, id=3),
    ],
]


@pytest.fixture
def run_with_crash(tmp_path, monkeypatch):
    """Run a stream with one file per micro-batch. The last batch fails after committing and is replayed on restart."""

    def run(start_query, table_name, batches):
        source = StreamSource(str(tmp_path / "inbox"), max_files_per_batch=1)
        original_publish = files.publish_text

        def publish_and_crash(*args):
            original_publish(*args)
            raise ConnectionError("lost before the checkpoint")

        for records in batches[:-1]:
            land(tmp_path / "inbox", table_name, records)
        start_query(source).awaitTermination()
        land(tmp_path / "inbox", table_name, batches[-1])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before"
        ):
            patch.setattr(files, "publish_text", publish_and_crash)
            start_query(source).awaitTermination()
        restarted_query = start_query(source)
        restarted_query.awaitTermination()
        assert restarted_query.recentProgress[0].numInputRows == len(batches[-1])

    return run


def test_ingest_deduplicates_cleaned_rows(spark, warehouse, run_with_crash):
    batches = [
        [
            {"id": 1, "place_id": 2, "created_at": "2024-01-01"},
            {"id": 2},
            {"id": 2, "title": "N/A"},
        ],
        [{"id": 3, "place_id": 9, "created_at": "1999-01-01"}],
        [
            {"id": 1, "place_id": 2, "created_at": "2024-01-01 01:00:00+01:00"},
            {"id": 2},
            {"id": 2, "title": " "},
        ],
    ]
    entities_df = create_raw_table(spark, "entities", ENTITIES)
    run_with_crash(
        partial(start_contact_ingest, warehouse, entities=entities_df),
        "contacts",
        batches,
    )
    expected = [(1, None, True), (2, None, False), (2, "", False), (3, None, False)]
    assert (
        rows(warehouse.read(INGESTED_CONTACTS), "id", "title", "known_place")
        == expected
    )


def test_long_running_ingest_never_reads_target_table_and_bounds_folder_count(
    spark, warehouse, tmp_path, monkeypatch
):
    for batch in range(50):
        land(tmp_path / "inbox", "contacts", [{"id": batch}, {"id": batch // 2}])
    original_read, tables_read = Snapshot.read, set()
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda snapshot, name: tables_read.add(name) or original_read(snapshot, name),
    )
    source = StreamSource(str(tmp_path / "inbox"), max_files_per_batch=1)
    start_contact_ingest(
        warehouse, source, create_raw_table(spark, "entities")
    ).awaitTermination()
    assert INGESTED_CONTACTS not in tables_read and warehouse.snapshot().number == 50
    assert [len(entry.folders) for entry in warehouse.snapshot().entries.values()] == [
        8,
        8,
    ]
    assert rows(warehouse.read(INGESTED_CONTACTS), "id") == list(zip(range(50)))


def test_place_counts_track_contact_moves_and_drop_transient_places(
    spark, warehouse, run_with_crash
):
    start_query = partial(
        changes.start_place_counts,
        warehouse,
        contacts=create_raw_table(spark, "contacts", CONTACTS),
    )
    run_with_crash(start_query, "contact_changes", FEED_FILES)
    assert rows(warehouse.read(changes.PLACE_COUNTS)) == [(1, 2, 0), (2, 1, 1)]


def test_activity_counts_each_change_once_by_event_time_hour(warehouse, run_with_crash):
    run_with_crash(
        partial(changes.start_change_activity, warehouse), "contact_changes", FEED_FILES
    )
    next_hour = START_TIME + timedelta(hours=1)
    assert rows(warehouse.read(changes.CHANGE_ACTIVITY)) == [
        (START_TIME, "insert", 1, 0, 0),
        (START_TIME, "update", 1, 1, 300 * 3600),
        (next_hour, "delete", 2, 0, 0),
        (next_hour, "update", 1, 0, 0),
    ]


def test_alerts_are_emitted_exactly_once(spark, warehouse, run_with_crash):
    saved_search = {
        "request_id": 8,
        "kind": "contains",
        "field_name": "title",
        "term": "FIN_NCE",
    }
    requests_df = create_raw_table(spark, "search_requests", [saved_search])
    entities_df = create_raw_table(spark, "entities", ENTITIES)
    start_query = partial(
        changes.start_search_alerts,
        warehouse,
        requests=requests_df,
        entities=entities_df,
    )
    run_with_crash(start_query, "contact_changes", FEED_FILES)
    assert rows(
        warehouse.read(changes.ALERTS), "request_id", "change_id", "contact_id"
    ) == [(8, 1, 2), (8, 5, 1)]
