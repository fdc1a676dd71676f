"""WARC round-trip tests. The corrupt archives and the payloads that look like WARC records are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from contactlake.llm import queries
from contactlake.llm.warc import (
    extract_page_id,
    read_archives,
    restore_pages,
    write_archives,
)
from contactlake.llm.warc_records import compress_record, build_page_record
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import create_inline_table
from tests.llm.support import with_clashing_columns
from tests.support import rows, values

NOW = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)


def create_pages_df(spark, records):
    return create_inline_table(
        spark, records, "page_id bigint, url string, html string"
    ).repartition(2)


def record(page_id, payload):
    return build_page_record(
        page_id, "http://site.example/", payload, None, "2025-01-01T00:00:00Z"
    )


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.mark.parametrize(
    ("gzip_level", "split_bytes"), [(None, 1500), (6, 700), (1, 1 << 20)]
)
def test_pages_with_embedded_warc_records_round_trip(
    spark, tmp_path, gzip_level, split_bytes
):
    embedded_record = record(666, b"not a page").decode()
    htmls = [
        embedded_record * 20,
        embedded_record.removesuffix("\r\n\r\n"),
        "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n",
        "é😀\r\n\r\n",
    ]
    records = [
        (page_id, f"http://site.example/{'p' * 1500 * page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    records += [
        (page_id, "http://site.example/", f"<p>{page_id}</p>")
        for page_id in range(10, 30)
    ]
    archive_dir = str(tmp_path / "odd [name] 100%")
    assert write_archives(
        create_pages_df(spark, records), archive_dir, NOW, gzip_level
    ) == len(records)
    result_df = read_archives(spark, archive_dir, split_bytes).select(
        extract_page_id("record_id"), "url", "payload", "date"
    )
    assert rows(result_df) == [
        (page_id, url, html.encode(), "2025-01-02T03:04:05Z")
        for page_id, url, html in records
    ]


def test_revisit_html_is_restored_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    htmls = ["<p>é</p>"] * 3 + ["tiny"] * 2 + [None, "<p>once</p>"]
    pages = [
        (page_id, f"http://site.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    write_archives(
        create_pages_df(spark, [*pages, pages[2]]),
        str(tmp_path),
        NOW,
        min_revisit_bytes=9,
    )
    records_df = materialize(read_archives(spark, str(tmp_path)))
    assert rows(restore_pages(records_df)) == sorted(
        (page_id, url, html or "") for page_id, url, html in [*pages, pages[2]]
    )
    assert rows(
        restore_pages(records_df.filter("record_type = 'revisit'")), "page_id", "html"
    ) == [(0, None), (1, None)]


def test_reads_nested_gzip_members_and_whole_file_gzip(spark, tmp_path):
    inner_members = b"".join(
        compress_record(record(page_id, b"inner"), 6) for page_id in range(5)
    )
    members = [
        compress_record(record(1, inner_members), 0),
        compress_record(record(2, b"after"), 6),
    ]
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record(3, b"x") + record(4, b"y"))
    )
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(spark, str(tmp_path), split_bytes=len(members[0]) // 2)
    assert rows(records_df.select(extract_page_id("record_id"), "offset")) == [
        (1, 0),
        (2, len(members[0])),
        (3, 0),
        (4, 0),
    ]


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(1, b"whole") + record(2, record(3, b"quoted") * 2)[:-50]
    )
    with pytest.raises(
        PySparkException, match=f"no whole record at byte {len(record(1, b'whole'))}"
    ):
        read_archives(spark, str(tmp_path)).collect()
    assert values(read_archives(spark, str(tmp_path), strict=False), "payload") == [
        b"whole"
    ]


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    records = [
        (-1, None, "é"),
        (7, "a\r\nb", "é"),
        (7, "", "é"),
        (None, "u", "é"),
        (2, "u", None),
        (3, "u", ""),
    ]
    with_clashing_columns(
        create_pages_df(spark, [*records, (4, "u", "É")])
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert rows(queries.archived_pages(spark, str(tmp_path))) == [
        (None, 2, digest("é"), "revisit", 7),
        (-1, 2, digest("é"), "revisit", 7),
        (2, 0, digest(""), "revisit", 3),
        (3, 0, digest(""), "response", None),
        (4, 2, digest("É"), "response", None),
        *[(7, 2, digest("é"), "response", None)] * 2,
    ]


def test_empty_input_writes_nothing_and_non_empty_output_dir_raises(spark, tmp_path):
    assert write_archives(create_pages_df(spark, []), str(tmp_path), NOW) == 0
    assert not rows(read_archives(spark, str(tmp_path)))
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, []), str(tmp_path), NOW)
