"""Inverted indexes stored as plain postings tables, with batch lookup of conjunctive queries.

Postings are written by the task that reads their documents, in runs sorted by token hash, so they are never
shuffled. Within each run, a lookup reads only the Parquet pages whose statistics may match its tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, size, transform
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from contactlake.operators.grouping import count_rows
from contactlake.operators.joins import join_lookup
from contactlake.operators.ordering import top_per_group
from contactlake.operators.pruning import covering_ranges, within_ranges
from contactlake.sources.scratch import materialize
from contactlake.sources.warehouse import TableLayout

TOKEN_HASH = "token_hash"
POSTINGS_LAYOUT = TableLayout(sort_by=TOKEN_HASH, in_runs=True)
# Indexes written by earlier versions also have a `token_bucket` column.
_TOKEN_COLUMNS = ("token", TOKEN_HASH, "token_bucket")
_RUN_BYTES = 48 << 20
_BATCH_ROWS = 1 << 16
_MIN_POSTINGS_PER_TASK = 1_000_000
_DOCUMENTS_PER_ESTIMATE = 1000


def to_postings(
    documents: DataFrame, key_columns: list[str], tokens: Column
) -> DataFrame:
    """Build one posting per stored document and each of its distinct `tokens`, in sorted runs for `POSTINGS_LAYOUT`.

    A lookup reads one page per token from every run, so partitions estimated to be smaller than a run are coalesced.
    """
    avg_tokens = (
        documents.limit(_DOCUMENTS_PER_ESTIMATE).agg(avg(size(tokens))).scalar()
    )
    [estimated_postings] = (
        documents.agg(count("*").alias("n"))
        .select(col("n") * greatest(avg_tokens, lit(1)))
        .first()
    )
    coalesced = documents.coalesce(
        max(int(estimated_postings) // _MIN_POSTINGS_PER_TASK, 1)
    )
    hashes = transform("token", lambda token: F.hash(token))
    return _explode_sorted_runs(
        coalesced.select(tokens.alias("token"), *key_columns).withColumn(
            TOKEN_HASH, hashes
        ),
        key_columns,
    )


def postings_of(postings: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join each row of `wanted` to the key of every document containing its `token`."""
    hash_ranges = covering_ranges(wanted.select(F.hash("token")))
    return join_lookup(
        postings.filter(within_ranges(TOKEN_HASH, hash_ranges)), wanted, "token"
    )


def select_rarest_tokens(
    postings: DataFrame, wanted: DataFrame, max_tokens: int
) -> DataFrame:
    """Reduce each conjunctive query to its `max_tokens` rarest tokens, which match a superset of its results."""
    document_counts = count_rows(
        postings_of(postings, wanted.select("token").distinct()), ["token"], "holders"
    )
    rarest = top_per_group(
        join_lookup(wanted, document_counts, "token", "left"),
        ["search_id"],
        ["holders", "token"],
        max_tokens,
    )
    return materialize(
        rarest.select(
            "search_id", least("needed", lit(max_tokens)).alias("needed"), "token"
        ),
        "tokens",
    )


def holders_of(postings: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the documents matching at least `needed` tokens of each `search_id`. `wanted` has one row per `token`."""
    key_columns = postings.drop(*_TOKEN_COLUMNS).columns
    match_counts = count_rows(
        postings_of(postings, wanted), ["search_id", "needed", *key_columns], "found"
    )
    return match_counts.filter("found >= needed").select("search_id", *key_columns)


def _explode_sorted_runs(documents: DataFrame, key_columns: list[str]) -> DataFrame:
    """Explode the token and hash arrays, then stably sort each run of about `_RUN_BYTES` by hash.

    Unlike sorting the whole partition, this never spills and its memory use does not grow with the partition.
    """
    run_bytes, batch_rows = _RUN_BYTES, _BATCH_ROWS

    def flush_run(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.concat_batches(batches)
        batches.clear()
        # Packing the row index into the low 32 bits makes NumPy's fastest sort stable.
        sort_keys = (run[TOKEN_HASH].to_numpy().astype(np.int64) << 32) | np.arange(
            len(run)
        )
        sort_keys.sort()
        for start in range(0, len(run), batch_rows):
            yield run.take(sort_keys[start : start + batch_rows] & 0xFFFFFFFF)

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            keys = batch.select(key_columns).take(batch["token"].value_parent_indices())
            columns = [
                batch["token"].flatten(),
                *keys.columns,
                batch[TOKEN_HASH].flatten(),
            ]
            buffer.append(pa.record_batch(columns, names=batch.schema.names))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= run_bytes:
                yield from flush_run(buffer)
                buffered_bytes = 0
        if buffer:
            yield from flush_run(buffer)

    output_types = {
        "token": StringType(),
        **{name: documents.schema[name].dataType for name in key_columns},
        TOKEN_HASH: IntegerType(),
    }
    return documents.mapInArrow(
        generate_runs,
        StructType([StructField(*field) for field in output_types.items()]),
    )
