"""Write WARC archives and read them in parallel splits using boundary-chain verification.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded in a payload. Each
task therefore only lists candidate records, each with the offset at which its successor would start. The valid
records are those reachable from the start of the file through these pointers. Pointer jumping finds them in a
logarithmic number of steps, first within each split and then across splits.

Tasks read byte ranges through PyArrow, so archives can be stored on a shared mount, HDFS, S3, GCS or Azure.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from contactlake.llm.arrays import iter_utf8_texts
from contactlake.llm.frames import materialize_lookup
from contactlake.llm.warc_records import (
    GZIP_MAGIC,
    PAGE_ID_PATTERN,
    PLAIN_MAGIC,
    compress_record,
    gzip_successor,
    build_page_record,
    parse_records,
    plain_successor,
)
from contactlake.operators.joins import join_lookup
from contactlake.sources.files import list_files
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import create_inline_table

_SPLIT_SCHEMA = "file string, size bigint, start bigint, end bigint"
_CANDIDATE_SCHEMA = f"{_SPLIT_SCHEMA}, offsets array<bigint>, successors array<bigint>, exits array<bigint>"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(
            ["record_type", "record_id", "refers_to", "url", "date", "http_headers"],
            pa.string(),
        ),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    gzip_level: int | None = 1,
    min_revisit_bytes: int = 0,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new or empty directory and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id` is written as the
    `response` and its duplicates as `revisit` records. Smaller payloads are always stored in full.

    Each task writes one archive, gzipped per record unless `gzip_level` is None. An archive is moved into place only
    once complete, under a deterministic name, so task retries are idempotent.

    Null html is written as an empty payload, and long pages are not truncated. A null or empty url reads back as
    null; spaces and control characters in urls are percent-encoded. A null id ranks lowest, and rows that tie on the
    largest id are all responses. Other columns are ignored, and an empty DataFrame writes nothing.
    """
    if list_files(pages.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, root = _resolve_location(output_dir)
        file_system.create_dir(root)
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for batch in chain([first_batch], batches):
                ids, urls, original_ids = (
                    batch[name].to_pylist() for name in ("page_id", "url", "refers_to")
                )
                for page in zip(
                    ids, urls, iter_utf8_texts(batch["html"]), original_ids, strict=True
                ):
                    record = build_page_record(*page, date)
                    archive.write(
                        record
                        if gzip_level is None
                        else compress_record(record, gzip_level)
                    )
                record_count += len(batch)
        file_system.move(
            temp_path, f"{root}/part-{TaskContext.get().partitionId():06d}{suffix}"
        )
        yield pa.record_batch({"records": [record_count]})

    partition_counts = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records bigint"
    )
    return partition_counts.agg(zeroifnull(F.sum("records"))).first()[0]


def read_archives(
    spark: SparkSession,
    input_dir: str,
    split_bytes: int = 16 << 20,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files under a directory, in splits of `split_bytes`.

    `offset` is the start of the record, or of its gzip member, within `file`. `payload_bytes` and the base-32 SHA-1
    `payload_digest` are computed from `payload`; a revisit has no payload and reports the values it declares for the
    original. If the record chain is broken, reading fails with the file and offset when `strict` is set, and
    otherwise keeps the records before the break. A directory without archives returns no rows.
    """
    files = list_files(spark, input_dir)
    archives = [
        (file.path, file.size)
        for file in files
        if file.name.endswith((".warc", ".warc.gz"))
    ]
    split_counts = [-(-size // split_bytes) for _, size in archives]
    n_tasks = max(1, sum(split_counts))

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _Split(split) as reader:
                offsets, successors = reader.candidates()
            exits = successors[
                _follow_record_chains(offsets, successors, np.zeros(len(offsets), bool))
            ]
            scan_result = {"offsets": offsets, "successors": successors, "exits": exits}
            yield pa.record_batch(
                {name: [value] for name, value in (split | scan_result).items()}
            )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _Split(split) as reader:
                yield from _batch_records(
                    chain.from_iterable(
                        reader.records(*span)
                        for span in _iter_verified_ranges(split, strict)
                    )
                )

    starts = explode(sequence(lit(0).cast("bigint"), col("size") - 1, lit(split_bytes)))
    splits = (
        create_inline_table(spark, archives, "file string, size bigint")
        .where("size > 0")
        .withColumn("start", starts)
    )
    splits = splits.withColumn("end", least("size", col("start") + split_bytes))
    candidates = materialize(
        splits.repartition(n_tasks).mapInArrow(scan_splits, _CANDIDATE_SCHEMA),
        "warc-candidates",
    )
    entry_points = _find_split_entry_points(candidates, max(split_counts, default=1))
    reachable_splits = candidates.join(
        entry_points.withColumn("start", expr(f"entry - entry % {split_bytes}")),
        ["file", "start"],
    )
    verified_splits = reachable_splits.where("entry < size").drop("exits")
    return verified_splits.repartition(n_tasks).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return the `page_id`, `url` and `html` of each response and revisit record from `read_archives`.

    A revisit takes the payload of the record it references, or null if that record is missing. Only referenced
    payloads are shuffled, once each. Invalid UTF-8 bytes become replacement characters. `records` is scanned several
    times, so materialize it first.
    """
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced_keys = materialize_lookup(
        revisits.select(xxhash64("refers_to").alias("ticket")).distinct(), "revisited"
    )
    referenced_responses = join_lookup(
        responses.withColumn("ticket", xxhash64("record_id")),
        referenced_keys,
        "ticket",
        "semi",
    )
    originals = referenced_responses.groupBy(col("record_id").alias("refers_to")).agg(
        F.max("payload").alias("payload")
    )
    resolved = responses.unionByName(
        join_lookup(revisits.drop("payload"), originals, "refers_to", "left")
    )
    html = make_valid_utf8(col("payload").cast("string"))
    return resolved.select(
        extract_page_id("record_id").alias("page_id"), "url", html.alias("html")
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the `page_id` from a record id generated by `write_archives`, or null if there is none."""
    return regexp_extract(record_id, PAGE_ID_PATTERN, 1).try_cast("bigint")


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to` to duplicate pages. Payloads are compared by SHA-256 because SHA-1 has known collisions."""
    digest = unhex(sha2(coalesce("html", lit("")), 256))
    hashed_pages = pages.select("page_id", "url", "html", digest.alias("digest"))
    large_pages = hashed_pages.where(zeroifnull(octet_length("html")) >= min_bytes)
    groups = large_pages.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    joined = join_lookup(
        hashed_pages,
        materialize_lookup(groups.where("copies > 1").drop("copies"), "payloads"),
        "digest",
        "left",
    )
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    return joined.select("page_id", "url", "html", refers_to.alias("refers_to"))


def _find_split_entry_points(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return each `entry` offset at which the record chain from the start of a `file` enters a split."""
    reachable = candidates.where("start = 0").select(
        "file", col("start").alias("entry")
    )
    edges = candidates.select("file", inline(arrays_zip("offsets", "exits"))).toDF(
        "file", "entry", "exit"
    )
    targets = candidates.select(
        "file", explode(array_distinct("exits")).alias("entry")
    ).union(reachable)
    edges = edges.join(targets, ["file", "entry"], "semi")
    for _ in range((max(1, max_splits) - 1).bit_length()):
        edges = materialize(edges, "warc-hops")
        reachable = materialize(
            reachable.union(reachable.join(edges, ["file", "entry"]).drop("entry")),
            "warc-entries",
        )
        edges = (
            edges.toDF("file", "entry", "via")
            .join(edges.toDF("file", "via", "exit"), ["file", "via"])
            .drop("via")
        )
    return reachable


def _follow_record_chains(
    offsets: np.ndarray, successors: np.ndarray, reachable: np.ndarray
) -> np.ndarray:
    """Propagate `reachable` in place along a split's chains and return the last index in each candidate's chain."""
    pointers = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[pointers] == successors, pointers, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return pointers


def _iter_verified_ranges(split: dict, strict: bool) -> Iterator[tuple[int, int]]:
    """Return the start and end offsets of each candidate reachable from the split's entry point."""
    offsets = np.array(split["offsets"], np.int64)
    successors = np.array(split["successors"], np.int64)
    reachable = offsets == split["entry"]
    _follow_record_chains(offsets, successors, reachable)
    chain_end = successors[reachable].max(initial=split["entry"])
    if strict and chain_end < split["end"]:
        raise ValueError(f"{split['file']} has no whole record at byte {chain_end}")
    return zip(offsets[reachable].tolist(), successors[reachable].tolist(), strict=True)


def _batch_records(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += 1024 + len(record.get("payload", b""))
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)


class _Split:
    """One byte range of an archive, buffered in memory. Records that extend past its end are read from the file."""

    def __init__(self, split: dict):
        self._name, self._size, self._start, self._end = (
            split[name] for name in ("file", "size", "start", "end")
        )
        self._gzipped = self._name.endswith(".gz")
        file_system, path = _resolve_location(self._name)
        self._file = file_system.open_input_file(path)
        self._data = self._file.read_at(
            self._end - self._start + len(PLAIN_MAGIC), self._start
        )

    def __enter__(self) -> "_Split":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and successor offsets of everything in the split that looks like a complete record."""
        magic, find_successor = (
            (GZIP_MAGIC, gzip_successor)
            if self._gzipped
            else (PLAIN_MAGIC, plain_successor)
        )
        offsets = (
            self._start + match.start()
            for match in re.finditer(re.escape(magic), self._data)
        )
        pairs = [
            (offset, successor)
            for offset in offsets
            if offset < self._end and (successor := find_successor(self._read, offset))
        ]
        return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    def records(self, start: int, end: int) -> Iterator[dict]:
        """Yield the record between two verified offsets, or several if one gzip member contains multiple records."""
        if end <= self._end:
            stream = io.BytesIO(self._read(start, end - start))
        else:
            stream = io.BufferedReader(self._file.get_stream(start, end - start))
        for record in parse_records(
            gzip.GzipFile(fileobj=stream) if self._gzipped else stream
        ):
            yield record | {"file": self._name, "offset": start}

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if size <= 0:
            return b""
        if offset + size <= self._end:
            return self._data[offset - self._start : offset - self._start + size]
        return self._file.read_at(size, offset)


def _resolve_location(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style location, which is not percent-encoded, to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", location, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return pyarrow.fs.LocalFileSystem(), path
    file_system, root = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return file_system, root.rstrip("/") + path
