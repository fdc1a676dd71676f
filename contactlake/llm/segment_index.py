"""Find the segment subsets shared between texts, along with the lengths of their inverted lists.

A subset's signature is the sum of its shingle hashes and a hash of its band and segment, so deleting a shingle is
a subtraction. There are about as many signatures as words, and nearly all are unique. They are therefore shuffled
as compressed arrays, one per text slice and hash bucket, and only the shared ones are expanded into rows.

A signature that is hot within a slice (`_CROWDED`) is known to be shared. Its entries are spread across all buckets,
and its own bucket receives only a summary entry (`_WITNESS`) with their weight. This prevents bucket skew.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from contactlake.llm.arrays import (
    lengths_to_offsets,
    find_run_boundaries,
    splitmix64,
    iter_text_slices,
)
from contactlake.llm.frames import limit_arrow_batch_size
from contactlake.llm.shingles import Similarity

_ENTRY_DTYPE = np.dtype(
    [
        ("signature", "<u8"),
        ("owner", "<i8"),
        ("band", "i1"),
        ("spare", "<i4"),
        ("segment", "<i4"),
        ("is_deletion", "?"),
        ("weight", "<f4"),
        ("state", "i1"),
    ]
)
_SHARED_ENTRY_SCHEMA = (
    "owner bigint, band tinyint, spare int, segment int, is_deletion boolean, "
    "subset_list bigint, subsets float, deletion_list bigint, deletions float"
)
_UNDECIDED, _CROWDED, _WITNESS = range(3)
_HOT_SIGNATURE_THRESHOLD = 16
# An inverted list that is hot in one slice is assumed to be this many times as long in the full corpus.
_HOT_SIGNATURE_FACTOR = 1000
_BUCKET_ENTRIES = 1 << 19
_WORKING_BYTES = 1 << 18
_TEXT_BYTES_PER_SUBSET = 12
_TEXT_BYTES_PER_ENTRY = 3


def estimate_bucket_count(texts: DataFrame, with_deletions: bool) -> int:
    """Estimate the number of buckets needed for each bucket's index entries to fit in task memory."""
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    return (
        total_bytes // _text_bytes_per_bucket(with_deletions)
        + texts.sparkSession.sparkContext.defaultParallelism
    )


def find_shared_entries(
    texts: DataFrame, similarity: Similarity, with_deletions: bool, n_buckets: int
) -> DataFrame:
    """Index each `owner` and its `text`, and return the entries that may match an entry from another row.

    Each signature has two inverted lists, whose lengths are `subsets` and `deletions`. For hot signatures, the lengths
    are estimates greater than 1. Similar texts share hundreds of lists, so lists with the same members get the same id.

    With deletions, `spare` is the number of steps that the set may skip in its `band`. Without deletions, only
    non-empty subsets are indexed, and a set that shares at most `spare` of them has no similar set. In that mode
    signatures are truncated, which can only add false positives, and `segment` is 0.
    """
    bytes_per_bucket = _text_bytes_per_bucket(with_deletions)

    def bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], bytes_per_bucket):
                entries = _build_slice_entries(
                    batch[text_slice], similarity, with_deletions
                )
                yield _serialize_entries(
                    _mark_hot_signatures(entries), n_buckets, shorten=not with_deletions
                )

    limit_arrow_batch_size(texts.sparkSession)
    serialized = texts.select("owner", "text").mapInArrow(
        bucket_entries, "bucket bigint, entries binary"
    )
    return serialized.groupBy("bucket").applyInArrow(
        _match_bucket, _SHARED_ENTRY_SCHEMA
    )


def _text_bytes_per_bucket(with_deletions: bool) -> int:
    return _BUCKET_ENTRIES * (
        _TEXT_BYTES_PER_ENTRY if with_deletions else _TEXT_BYTES_PER_SUBSET
    )


def _build_slice_entries(
    texts: pa.RecordBatch, similarity: Similarity, with_deletions: bool
) -> np.ndarray:
    """Build the index entries for a slice, a few texts at a time to keep the intermediate arrays small."""
    chunks = [np.empty(0, _ENTRY_DTYPE)]
    for text_slice in iter_text_slices(texts["text"], _WORKING_BYTES):
        if any(
            map(
                len,
                shingle_sets := list(
                    similarity.shingle_hashes(texts["text"][text_slice])
                ),
            )
        ):
            chunks.append(
                _build_index_entries(
                    texts["owner"][text_slice].to_numpy(),
                    shingle_sets,
                    similarity,
                    with_deletions,
                )
            )
    return _concat_entries(chunks)


def _build_index_entries(
    owners: np.ndarray,
    shingle_sets: list[np.ndarray],
    similarity: Similarity,
    with_deletions: bool,
) -> np.ndarray:
    partitions = [
        (row, *partition)
        for row, hashes in enumerate(shingle_sets)
        if len(hashes)
        for partition in similarity.partitions(len(hashes))
    ]
    row, band, segments, steps = np.array(partitions).T
    hashes = np.concatenate([shingle_sets[i] for i in row])
    partition_of_hash = np.repeat(
        np.arange(len(partitions)), [len(shingle_sets[i]) for i in row]
    )
    subset_offsets = lengths_to_offsets(segments)
    subset_of_hash = (
        subset_offsets[partition_of_hash]
        + (hashes >> 1).view(np.int64) % segments[partition_of_hash]
    )

    partition_idx = np.repeat(np.arange(len(partitions)), segments)
    segment = np.arange(len(partition_idx)) - subset_offsets[partition_idx]
    signatures = splitmix64((segment << 8 | band[partition_idx]).view(np.uint64))
    np.add.at(signatures, subset_of_hash, hashes)
    subsets = np.zeros(len(partition_idx), _ENTRY_DTYPE)
    subsets["signature"], subsets["weight"] = signatures, 1
    subsets["owner"], subsets["band"] = owners[row][partition_idx], band[partition_idx]
    if with_deletions:
        subsets["segment"], subsets["spare"] = (
            segment,
            (2 * segments - steps)[partition_idx],
        )
        deletions = subsets.take(subset_of_hash)
        deletions["signature"] -= hashes
        deletions["is_deletion"] = True
        return _concat_entries([subsets, deletions])
    non_empty = np.bincount(subset_of_hash, minlength=len(partition_idx)) > 0
    subsets["spare"] = (np.bincount(partition_idx[non_empty]) - steps)[partition_idx]
    # A set with too few non-empty subsets cannot be pruned using them alone, so report its empty subsets as shared.
    subsets["state"][~non_empty] = _CROWDED
    return subsets.compress(non_empty | (subsets["spare"] < 0))


def _group_by_signature(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature group id of each entry and the entry count of each group."""
    return np.unique(entries["signature"], return_inverse=True, return_counts=True)[1:]


def _find_repeat_candidates(entries: np.ndarray, min_count: int) -> np.ndarray:
    """Return the indices of entries whose signature occurs at least `min_count` times.

    Avoids a sort, at the cost of a few false positives.
    """
    hash_bins = (
        entries["signature"] & ((1 << len(entries).bit_length() + 1) - 1)
    ).view(np.int64)
    return np.flatnonzero((np.bincount(hash_bins) >= min_count).take(hash_bins))


def _mark_hot_signatures(entries: np.ndarray) -> np.ndarray:
    """Mark the entries of hot signatures, and add one summary entry per hot signature and `is_deletion` value."""
    indices = _find_repeat_candidates(entries, _HOT_SIGNATURE_THRESHOLD)
    indices = indices[entries["state"][indices] != _CROWDED]
    group_ids, counts = _group_by_signature(entries.take(indices))
    indices, group_ids = (
        values[counts[group_ids] >= _HOT_SIGNATURE_THRESHOLD]
        for values in (indices, group_ids)
    )
    entries["weight"][indices] = _HOT_SIGNATURE_FACTOR * counts[group_ids]
    summaries = entries.take(
        indices[
            np.unique(
                2 * group_ids + entries["is_deletion"][indices], return_index=True
            )[1]
        ]
    )
    summaries["state"] = _WITNESS
    stale_indices = indices[entries["state"][indices] == _WITNESS]
    entries["state"][indices] = _CROWDED
    return _concat_entries(
        [
            np.delete(entries, stale_indices) if len(stale_indices) else entries,
            summaries,
        ]
    )


def _concat_entries(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate entry arrays as raw bytes, which is many times faster than copying field by field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(_ENTRY_DTYPE)


def _serialize_entries(
    entries: np.ndarray, n_buckets: int, shorten: bool
) -> pa.RecordBatch:
    shuffle_keys = np.where(
        entries["state"] == _CROWDED,
        entries["owner"].view(np.uint64),
        entries["signature"],
    )
    bucket = (splitmix64(shuffle_keys) % n_buckets).view(np.int64)
    if shorten:
        entries["signature"] >>= 32
    order = np.argsort(bucket.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bounds = find_run_boundaries(bucket[order])
    # Transpose into byte planes so that every field except the signature compresses to almost nothing.
    planes = entries.take(order).view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    compress = zstandard.ZstdCompressor(level=1).compress
    blobs = [
        compress(planes[:, start:end].tobytes()) for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {"bucket": bucket[order[bounds[:-1]]], "entries": pa.array(blobs, pa.binary())}
    )


def _deserialize_entries(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(
        _ENTRY_DTYPE.itemsize, -1
    )
    return np.frombuffer(planes.T.tobytes(), _ENTRY_DTYPE)


def _match_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's shared entries. Signatures that only become hot here are flushed early to bound memory use."""
    buffer = []
    n_buffered = 0
    flush_threshold = 2 * _BUCKET_ENTRIES
    for batch in batches:
        for blob in batch["entries"]:
            buffer.append(_deserialize_entries(blob.as_py()))
            n_buffered += len(buffer[-1])
            if n_buffered > flush_threshold:
                hot_batch, pending = _emit_hot_entries(
                    _mark_hot_signatures(_concat_entries(buffer))
                )
                yield hot_batch
                buffer = [pending]
                n_buffered = len(pending)
                flush_threshold = len(pending) + _BUCKET_ENTRIES
    hot_batch, pending = _emit_hot_entries(_concat_entries(buffer))
    yield from (hot_batch, _emit_matches(pending))


def _emit_hot_entries(entries: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the hot entries as a record batch, and the remaining entries as an array."""
    hot, remaining = (
        entries.compress((entries["state"] == _CROWDED) == is_hot)
        for is_hot in (True, False)
    )
    return (
        _to_record_batch(
            hot, _list_ids_from_signature(hot), np.column_stack([hot["weight"]] * 2)
        ),
        remaining,
    )


def _emit_matches(entries: np.ndarray) -> pa.RecordBatch:
    """Match entries by signature. The input must hold all entries of its signatures, including summary entries."""
    entries = entries.take(_find_repeat_candidates(entries, 2))
    group_ids, counts = _group_by_signature(entries)
    list_idx = 2 * group_ids + entries["is_deletion"]
    member_hashes = np.zeros(2 * len(counts), np.uint64)
    np.add.at(member_hashes, list_idx, splitmix64(~entries["owner"].astype(np.uint64)))
    lengths = np.bincount(list_idx, entries["weight"], len(member_hashes)).reshape(
        -1, 2
    )[group_ids]
    has_summary = (
        np.bincount(group_ids, entries["state"] == _WITNESS)[group_ids, None] > 0
    )
    list_ids = np.where(
        has_summary,
        _list_ids_from_signature(entries),
        member_hashes.reshape(-1, 2)[group_ids],
    )
    matched = (
        (entries["state"] == _UNDECIDED) & (counts[group_ids] > 1) & (lengths[:, 0] > 0)
    )
    return _to_record_batch(
        entries.compress(matched), list_ids[matched], lengths[matched]
    )


def _list_ids_from_signature(entries: np.ndarray) -> np.ndarray:
    """Derive both inverted list ids from a hot signature, because no single task sees all members of its lists."""
    return np.column_stack([entries["signature"], ~entries["signature"]])


def _to_record_batch(
    entries: np.ndarray, names: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    columns = {
        name: entries[name].copy()
        for name in ("owner", "band", "spare", "segment", "is_deletion")
    }
    for i, kind in enumerate(("subset", "deletion")):
        columns |= {
            f"{kind}_list": names[:, i].astype(np.int64),
            f"{kind}s": lengths[:, i].astype(np.float32),
        }
    return pa.record_batch(columns)
