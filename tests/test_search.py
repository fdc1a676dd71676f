"""Tests for search over a warehouse built from small sample datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from contactlake.operators.postings import POSTINGS_LAYOUT, to_postings, holders_of
from contactlake.plans import indexes, search, searches
from contactlake.plans.search_table import search_rows
from contactlake.queries import searching
from contactlake.sources.tables import create_inline_table
from tests.support import (
    create_cleaned_tables,
    get_executed_plan,
    create_raw_table,
    rows,
    count_scanned_rows,
    measure_shuffle,
    make_technology_records,
    values,
    write_data_dir,
)


def create_requests_df(spark, requests):
    return create_raw_table(
        spark,
        "search_requests",
        ({"request_id": i, **request} for i, request in enumerate(requests)),
    )


def test_search_rows_merge_places_with_matching_attributes(spark):
    tables = create_cleaned_tables(
        spark,
        contacts=[
            {"id": 1, "place_id": 1},
            {"id": 1, "place_id": 2},
            {"id": 2, "place_id": 2},
        ],
        entities=[
            {"place_id": 1, "address": "north"},
            {"place_id": 1, "address": "south"},
            {"place_id": 2},
        ],
        techstacks=make_technology_records({1: ["Pay"], 2: ["Maps"]}),
    )
    expected = [(1, "maps pay pay", ["map", "pay"]), (2, "maps", ["map"])]
    assert rows(search_rows(tables), "contact_id", "tech_names", "document") == expected


def test_text_search_stems_once_and_shuffles_contacts_twice(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    contacts = [
        {"id": key, "place_id": key, "title": "Director of Finance"} for key in (1, 2)
    ]
    data_dir = write_data_dir(tmp_path, contacts=contacts, entities=[{"place_id": 1}])
    plan = get_executed_plan(searching.search_text(spark, data_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\((?:id#|coalesce\(place_id#)", plan))
        == 2
    )


def test_rare_token_lookup_scans_small_fraction_of_postings(spark, warehouse):
    tokens = expr("array('common', concat('rare', id))")
    with warehouse.transaction() as transaction:
        transaction.replace(
            "index", to_postings(spark.range(500_000), ["id"], tokens), POSTINGS_LAYOUT
        )
    query_tokens = [(key, 1, f"rare{key}") for key in range(40)]
    query_tokens_df = create_inline_table(
        spark, query_tokens, "search_id int, needed int, token string"
    )
    matches_df = holders_of(warehouse.read("index"), query_tokens_df)
    assert rows(matches_df) == [(key, key) for key in range(40)]
    assert 0 < count_scanned_rows(matches_df) < 0.05 * 1_000_000


def test_postings_are_written_without_shuffle(spark, warehouse):
    postings_df = to_postings(
        spark.range(5000), ["id"], expr("array('common', concat('rare', id))")
    )
    with warehouse.transaction() as transaction:
        assert (
            measure_shuffle(
                spark,
                lambda: transaction.replace("index", postings_df, POSTINGS_LAYOUT),
            ).records
            == 0
        )
    assert rows(warehouse.read("index")) == rows(postings_df)


def test_postings_are_sorted_within_each_run(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    monkeypatch.setattr("contactlake.operators.postings._RUN_BYTES", 1)
    tokens = expr(
        "CASE WHEN id % 7 > 1 THEN array('é', string(id % 5)) WHEN id % 7 = 1 THEN array() END"
    )
    documents_df = spark.range(0, 100, 1, 1)
    exploded = (
        documents_df.select(explode(tokens).alias("token"), "id")
        .withColumn("hash", F.hash("token"))
        .collect()
    )
    assert to_postings(documents_df, ["id"], tokens).collect() == sorted(
        exploded, key=lambda row: (row.id // 40, row.hash)
    )


def test_lexeme_statistics_partition_count_scales_with_postings(spark, monkeypatch):
    monkeypatch.setattr(indexes, "_POSTINGS_PER_TASK", 10)
    postings_df = spark.range(400).selectExpr(
        "string(id % 2) AS token", "id DIV 4 AS contact_id"
    )
    stats_df = indexes.lexeme_statistics(postings_df)
    assert rows(stats_df) == [(token, 200, 100, 0, 99) for token in "01"]
    [num_partitions] = re.findall(
        r"hashpartitioning\([^,]+, contact_id#\d+L, (\d+)\)",
        get_executed_plan(stats_df),
    )
    assert int(num_partitions) >= 40
