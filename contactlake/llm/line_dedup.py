"""Line-level deduplication across documents using a sharded minimal perfect hash index.

A line's key is the line with surrounding ASCII whitespace stripped and ASCII letters lowercased. Keys are shuffled
only as 128-bit hashes. Each index shard is a single row holding a perfect hash and the arrays it indexes, about 21
bytes per key. Lines are looked up in those arrays, which avoids a line-level join.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from contactlake.llm.arrays import (
    find_run_boundaries,
    iter_text_slices,
    iter_utf8_texts,
)
from contactlake.llm.frames import limit_arrow_batch_size, unpack_rows, pack_row
from contactlake.llm.perfect_hash import PerfectHash
from contactlake.operators.joins import join_lookup
from contactlake.sources.scratch import materialize

_MIN_DOC_ID = -(1 << 63)
_SHARD_SCHEMA = "shard bigint, levels array<binary>, fingerprints binary, counts binary, owners binary"
_CLEANED_SCHEMA = "text string, n_lines bigint, n_dropped bigint"
_CLEANED_ARROW_TYPE = pa.struct(
    [("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]
)


class LineIndex(NamedTuple):
    """A materialized, sharded index of the `n_keys` repeated keys with at least `min_length` code points."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_length: int


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    shard_keys: int = 1 << 18,
    broadcast_keys: int = 1 << 21,
) -> DataFrame:
    """Drop lines whose key has at least `min_length` code points and occurs in at least `min_documents` documents.

    Of those documents, the one with the largest `doc_id` keeps the line. Text is split and rejoined on line feeds.
    Returns every row with the cleaned `text`, the original line count `n_lines`, and `n_dropped`.

    An index of up to `broadcast_keys` keys (44 MB by default) is broadcast, so the documents are never shuffled.
    For a larger index, line hashes are shuffled to the shards instead. Both strategies give the same result.

    Null or empty text counts as one empty line and is returned as an empty string; long texts are not truncated.
    Every row counts as a document, rows tied on the largest id all keep the line, and null ids rank lowest. Other
    columns pass through unless they share a name with an output column, and empty input produces an empty result.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    index = build_line_index(docs, min_length, shard_keys)
    packed = docs.select(
        pack_row(docs), coalesce("doc_id", lit(_MIN_DOC_ID)).alias("doc_id")
    )
    if index.n_keys <= broadcast_keys:
        cleaned = _probe_with_broadcast(packed, index, min_documents)
    else:
        cleaned = _probe_with_shuffle(
            packed, index, min_documents, probes_per_task=4 * shard_keys
        )
    return unpack_rows(
        cleaned,
        {field.name: col("cleaned")[field.name] for field in _CLEANED_ARROW_TYPE},
    )


def build_line_index(docs: DataFrame, min_length: int, shard_keys: int) -> LineIndex:
    """Compute each key's document frequency and index the repeated keys in shards of about `shard_keys` keys.

    Keys found in only one document need no slot: their fingerprint check fails, which identifies them as not repeated.
    """
    texts = docs.select(coalesce("doc_id", lit(_MIN_DOC_ID)).alias("doc_id"), "text")
    lines = _explode_line_hashes(texts, min_length).filter("is_first")
    key_counts = lines.groupBy("route", "fingerprint").agg(
        count("*").alias("documents"), F.max("doc_id").alias("owner")
    )
    repeated_keys = materialize(key_counts.filter("documents > 1"), "line-keys")
    n_keys = repeated_keys.count()
    n_shards = max(1, -(-n_keys // shard_keys))
    keys_by_shard = repeated_keys.withColumn(
        "shard", pmod("route", lit(n_shards))
    ).groupBy("shard")
    shards = materialize(
        keys_by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), "line-index"
    )
    return LineIndex(shards, n_shards, n_keys, min_length)


class _IndexShard:
    """A single index shard, deserialized for lookups."""

    def __init__(self, shard_row: Mapping):
        self.hash = PerfectHash(shard_row["levels"])
        self.fingerprints = np.frombuffer(shard_row["fingerprints"], "<u8")
        self.counts = np.frombuffer(shard_row["counts"], "<u4")
        self.owners = np.frombuffer(shard_row["owners"], "<i8")

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines to drop, given each line's key hash and document id."""
        slots = self.hash.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.owners[slots] != doc_ids)
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_line_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    shard = {
        "shard": lines["shard"][0].as_py(),
        "levels": perfect_hash.levels,
        "fingerprints": keys[slot_order, 1].astype("<u8").tobytes(),
        "counts": lines["documents"]
        .to_numpy()[slot_order]
        .clip(max=(1 << 32) - 1)
        .astype("<u4")
        .tobytes(),
        "owners": lines["owner"].to_numpy()[slot_order].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _probe_with_broadcast(
    df: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    broadcast_shards = df.sparkSession.sparkContext.broadcast(
        [row.asDict() for row in index.shards.collect()]
    )
    n_shards = index.n_shards
    min_length = index.min_length

    @arrow_udf(_CLEANED_SCHEMA)
    def clean_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = {
            shard_row["shard"]: _IndexShard(shard_row)
            for shard_row in broadcast_shards.value
        }
        for doc_ids, texts in batches:
            for chunk in iter_text_slices(texts):
                row_indices, line_numbers, keys = _hash_lines(texts[chunk], min_length)
                line_doc_ids = doc_ids[chunk].to_numpy()[row_indices]
                shard_ids = keys[:, 0].view(np.int64) % n_shards
                drop_mask = np.zeros(len(keys), bool)
                for shard_id, shard in shards.items():
                    in_shard = shard_ids == shard_id
                    drop_mask[in_shard] = shard.drops(
                        keys[in_shard], line_doc_ids[in_shard], min_documents
                    )
                offsets = np.searchsorted(
                    row_indices[drop_mask], np.arange(chunk.stop - chunk.start + 1)
                )
                dropped_lines = line_numbers[drop_mask].tolist()
                yield _remove_lines(
                    texts[chunk],
                    (dropped_lines[start:end] for start, end in pairwise(offsets)),
                )

    return df.withColumn("cleaned", clean_texts("doc_id", "row.text"))


def _probe_with_shuffle(
    df: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Probe the index with a shuffle, replicating each shard by its probe count to mitigate skew from hot keys."""

    def probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(lines), bool)
        if len(lines) and len(shard):
            drop_mask = _IndexShard(shard.to_pylist()[0]).drops(
                _extract_line_keys(lines), lines["doc_id"].to_numpy(), min_documents
            )
        return lines.select(["doc_id", "version", "line"]).filter(drop_mask)

    @arrow_udf(_CLEANED_SCHEMA)
    def clean_texts(texts: pa.Array, dropped_lines: pa.Array) -> pa.Array:
        return _remove_lines(
            texts, (line_numbers or () for line_numbers in dropped_lines.to_pylist())
        )

    # Hash the text to distinguish rows that share a doc_id.
    df = df.withColumn("version", xxhash64("row.text"))
    lines = _explode_line_hashes(
        df.select("doc_id", "version", "row.text"), index.min_length
    )
    lines = materialize(
        lines.withColumn("shard", pmod("route", lit(index.n_shards))), "probes"
    )
    replica_counts = lines.groupBy("shard").agg(
        ceil(count("*") / probes_per_task).alias("copies")
    )
    probes = join_lookup(lines, replica_counts, "shard").withColumn(
        "copy", pmod(xxhash64(*lines.columns), "copies")
    )
    shards = index.shards.join(replica_counts, "shard").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    cogrouped = (
        probes.drop("copies")
        .groupBy("shard", "copy")
        .cogroup(shards.drop("copies").groupBy("shard", "copy"))
    )
    matches = cogrouped.applyInArrow(
        probe_shard, "doc_id bigint, version bigint, line bigint"
    )
    dropped_by_doc = matches.groupBy("doc_id", "version").agg(
        collect_set("line").alias("dropped")
    )
    return join_lookup(df, dropped_by_doc, ["doc_id", "version"], "left").withColumn(
        "cleaned", clean_texts("row.text", "dropped")
    )


def _explode_line_hashes(df: DataFrame, min_length: int) -> DataFrame:
    """Explode `text` into one row per line whose key has at least `min_length` code points.

    Adds the `line` number, the two halves of the key's hash (`route` and `fingerprint`), and `is_first`, which marks
    the key's first occurrence in its document.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                row_indices, line_numbers, keys = _hash_lines(
                    batch["text"][chunk], min_length
                )
                route, fingerprint = keys.view(np.int64).T
                order = np.lexsort((route, fingerprint, row_indices))
                is_first = np.zeros(len(row_indices), bool)
                for column in (row_indices, route, fingerprint):
                    is_first[order[find_run_boundaries(column[order])[:-1]]] = True
                passthrough = batch[chunk].drop_columns("text").take(row_indices)
                names = [
                    *passthrough.schema.names,
                    "line",
                    "route",
                    "fingerprint",
                    "is_first",
                ]
                yield pa.record_batch(
                    [*passthrough.columns, line_numbers, route, fingerprint, is_first],
                    names,
                )

    schema = (
        df.drop("text").schema.toDDL()
        + ", line bigint, route bigint, fingerprint bigint, is_first boolean"
    )
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(hash_batches, schema)


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and key hash of each line whose key has at least `min_length` code points."""
    counts, line_numbers, digests = [], [], []
    for text in iter_utf8_texts(texts):
        start = len(line_numbers)
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                line_numbers.append(line_number)
                digests.append(xxhash.xxh3_128_digest(key))
        counts.append(len(line_numbers) - start)
    keys = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return (
        np.repeat(np.arange(len(counts)), counts),
        np.array(line_numbers, np.int64),
        keys,
    )


def _extract_line_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack(
        [lines["route"].to_numpy(), lines["fingerprint"].to_numpy()]
    ).view(np.uint64)


def _remove_lines(texts: pa.Array, dropped_lines: Iterable[Iterable[int]]) -> pa.Array:
    results = []
    for text, to_drop in zip(
        iter_utf8_texts(texts), map(set, dropped_lines), strict=True
    ):
        lines = text.split(b"\n")
        cleaned_text = (
            b"\n".join(
                line
                for line_number, line in enumerate(lines)
                if line_number not in to_drop
            )
            if to_drop
            else text
        )
        results.append(
            (cleaned_text.decode(errors="replace"), len(lines), len(to_drop))
        )
    return pa.array(results, _CLEANED_ARROW_TYPE)
