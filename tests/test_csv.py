"""Tests for CSV delivery ingestion and CSV export. The malformed files are synthetic."""

import csv
import gzip
import io
import logging
import random
import re
from datetime import UTC, datetime

import pytest

from contactlake.plans.delivery_audit import audit
from contactlake.plans.ingest import (
    ingest,
    ingest_all,
    read_inferred,
    seed_empty_mappings,
    seed_mapping,
)
from contactlake.schemas import ENTITIES, TENANT_A, TENANT_B
from contactlake.sources.csv_export import read_csv, write_csv
from contactlake.sources.csv_lines import read_chunks
from contactlake.sources.csv_records import (
    LINES_PER_CHUNK,
    chunk_archive_lines,
    split_records,
)
from contactlake.sources.delivery import Delivery
from contactlake.sources.tables import create_inline_table
from tests.support import (
    make_csv_line_records,
    create_cleaned_tables,
    get_executed_plan,
    create_raw_table,
    rows,
    values,
)


def create_chunks_df(spark, files, lines_per_chunk=LINES_PER_CHUNK):
    return chunk_archive_lines(
        create_raw_table(spark, "csv_lines", make_csv_line_records(files)),
        lines_per_chunk,
    )


def parse_csv_reference(content: str) -> list[list[str]] | None:
    """Parse records with Python's `csv.reader`. Return None if the content ends inside a quoted field."""
    *records, last_record = csv.reader(
        io.StringIO(content.removeprefix("\ufeff") + "end\n", newline="\n")
    )
    return [record for record in records if record] if last_record == ["end"] else None


@pytest.mark.parametrize("lines_per_chunk", [1, 3, 4096])
def test_parallel_splitting_matches_serial_parsing(spark, lines_per_chunk):
    rng = random.Random(lines_per_chunk)
    symbols = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "a",
        " ",
        "\\",
        "é",
        "\ufeff",
    ]
    contents = [
        "".join(rng.choices(symbols, k=rng.randrange(40))) + "\n" for _ in range(400)
    ]
    records_df = split_records(
        create_chunks_df(
            spark, [("any", content) for content in contents], lines_per_chunk
        )
    )
    actual = {}
    for row in records_df.orderBy("file_id", "chunk", "position").collect():
        actual[row.file_id] = (
            None
            if row.open_quote
            else actual.get(row.file_id, []) + [row.fields] * bool(row.fields)
        )
    assert actual == {
        file_id: parse_csv_reference(content)
        for file_id, content in enumerate(contents, 1)
    }


def test_ids_follow_file_order_across_splits_and_chunks(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    titles = [
        f'clerk\n\n"{index}",\nward' if index % 3 else "clerk" for index in range(9000)
    ]
    delivery_dir = tmp_path / "odd [name] 100%+"
    (delivery_dir / "contacts").mkdir(parents=True)
    for name, file_titles in (("2.csv", titles[:8000]), ("10.csv", titles[8000:])):
        with open(
            delivery_dir / "contacts" / name, "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file).writerows([["Title"], *zip(file_titles)])
    contacts_df = ingest(Delivery.open(spark, str(delivery_dir)), "contacts")
    assert rows(contacts_df, "id", "title") == list(enumerate(titles, 1))


def test_unreadable_files_are_reported_and_valid_files_are_loaded(
    spark, tmp_path, caplog
):
    (tmp_path / "entities").mkdir()
    content_by_status = {
        "empty": "",
        "open_quote": 'a\n"b',
        "repeated_column": "a,A\n",
        "too_wide": "a\n1,2",
        "ok": "Place_Fips\n00123",
    }
    for file_id, content in enumerate(content_by_status.values()):
        (tmp_path / "entities" / f"{file_id}.csv").write_text(content)
    with caplog.at_level(logging.WARNING):
        delivery = Delivery.open(spark, str(tmp_path))
    assert rows(delivery.report(), "file_id", "status") == list(
        enumerate(content_by_status)
    )
    assert caplog.text.count("Skipping unreadable entities file") == 4
    tables = ingest_all(delivery)
    assert rows(tables["entities"], "place_id", "place_fips") == [(None, "00123")]
    assert tables["contacts"].isEmpty()


def test_every_delivery_file_is_loaded_or_reported(spark, tmp_path, caplog):
    (tmp_path / "contacts" / "2024").mkdir(parents=True)
    for (
        name
    ) in "contacts-2024.csv contacts/2024/a.csv contacts/1.csv budgets.csv _contacts.csv notes.txt".split():
        (tmp_path / name).write_text("title\nClerk\n")
    for name in ("contacts.csv.gz", "contacts/1.csv.gz"):
        (tmp_path / name).write_bytes(gzip.compress(b"title\nMayor\n"))
    (tmp_path / "contacts" / "99.csv").write_text('title\n"never closed\n')
    (tmp_path / "techstacks.csv").write_text("name\n")
    assert rows(
        audit(
            Delivery.open(spark, str(tmp_path)), ["contacts", "entities", "techstacks"]
        )
    ) == [
        ("budgets", "unexpected", 1, [], 1, None, False),
        ("contacts", "partial", 6, [99], 5, 5, False),
        ("entities", "absent", 0, [], 0, 0, True),
        ("techstacks", "empty", 1, [], 0, 0, False),
    ]
    for message in (
        "_contacts.csv",
        "notes.txt",
        "budgets",
        "file 99",
        "techstacks has no rows",
        "nothing to search",
    ):
        assert message in caplog.text


def test_record_splitting_does_not_shuffle_file_contents(spark, tmp_path):
    (tmp_path / "contacts.csv").write_text("title\nClerk\n")
    plan = get_executed_plan(split_records(read_chunks(spark, str(tmp_path))))
    assert all(
        "open_quote" in shuffle for shuffle in re.findall("hashpartitioning.*", plan)
    )


def test_empty_dir_returns_declared_schema_and_missing_dir_raises(spark, tmp_path):
    assert ingest(Delivery.open(spark, str(tmp_path)), "entities").schema == ENTITIES
    with pytest.raises(FileNotFoundError):
        Delivery.open(spark, str(tmp_path / "misspelt"))


def test_ingest_preserves_source_ids_and_deduplicates_rows(spark):
    files = [
        ("contacts", "ID,title\n7,Mayor\n7.0, Mayor\n"),
        ("contacts", "title\nClerk\n"),
    ]
    assert rows(
        ingest(Delivery(create_chunks_df(spark, files)), "contacts"), "id", "title"
    ) == [(None, "Clerk"), (7, "Mayor")]


def test_undeclared_columns_can_be_read_with_inferred_types(spark):
    files = [
        ("contacts", "Position,Score.1,Verified\nMayor,1,TRUE\n"),
        ("contacts", "score.1,Age\n2.5, 40\nNA\n"),
    ]
    df = read_inferred(Delivery(create_chunks_df(spark, files)), "contacts")
    assert df.dtypes == [
        ("position", "string"),
        ("score.1", "double"),
        ("verified", "boolean"),
        ("age", "bigint"),
    ]
    assert rows(df) == [
        (None, None, None, None),
        (None, 2.5, None, 40),
        ("Mayor", 1.0, True, None),
    ]


def test_export_round_trips_through_spark_and_python_csv_readers(spark, tmp_path):
    texts = [
        "NA",
        " pad ",
        'a,"b"',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\\",
        '\\"',
    ]
    texts += ["#x", "é😀", "a\x00b", "x" * 70_000]
    timestamp = datetime(2024, 3, 5, 23, 59, 59, 123_456, tzinfo=UTC)
    records = [(text, timestamp) for text in [*texts, "", None]]
    df = create_inline_table(spark, records, "text string, at timestamp").repartition(2)
    for _ in range(2):
        write_csv(df, str(tmp_path / "out"), mode="overwrite")
    expected = [(text, timestamp) for text in [None, None, *sorted(texts)]]
    assert rows(read_csv(spark, str(tmp_path / "out"), df.schema)) == expected
    part_files = [
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in (tmp_path / "out").glob("*.csv")
    ]
    assert sorted(
        record["text"]
        for part_file in part_files
        for record in csv.DictReader(part_file)
    ) == sorted([*texts, "", ""])


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), mode="overwrite")
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_seeding_is_deterministic_regardless_of_duplicates_and_partitioning(spark):
    entities_df = create_raw_table(
        spark, "entities", [{"place_id": place_id} for place_id in [None, *range(200)]]
    )
    mapping_a = rows(seed_mapping(entities_df, TENANT_A))
    assert mapping_a == rows(
        seed_mapping(entities_df.union(entities_df.limit(50)).repartition(7), TENANT_A)
    )
    mapping_b = rows(seed_mapping(entities_df, TENANT_B))
    for mapping, id_pattern in (
        (mapping_a, "00[A-Z0-9]{10}"),
        (mapping_b, "[A-Za-z0-9]{8}"),
    ):
        crm_ids, place_ids = map(set, zip(*mapping))
        assert len(crm_ids) == len(place_ids - {None}) == 5 and all(
            re.fullmatch(id_pattern, crm_id) for crm_id in crm_ids
        )
    assert {place_id for _, place_id in mapping_a} != {
        place_id for _, place_id in mapping_b
    }


def test_only_empty_mappings_are_seeded_and_written(spark, tmp_path):
    tables = create_cleaned_tables(
        spark,
        entities=[{"place_id": 1}, {"place_id": 2}, {}],
        customera=[{"sfdc_id": None}],
    )
    seeded_mappings = seed_empty_mappings(tables, str(tmp_path))
    assert (
        list(seeded_mappings)
        == [path.name for path in tmp_path.iterdir()]
        == ["customerb"]
    )
    assert values(seeded_mappings["customerb"], "place_id") == [1, 2]
    assert rows(ingest(Delivery.open(spark, str(tmp_path)), "customerb")) == rows(
        seeded_mappings["customerb"]
    )
