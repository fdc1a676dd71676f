"""Run `foreachBatch` streams over a landing directory of Parquet files.

Spark delivers each micro-batch at least once. Every batch handler in this package is idempotent and commits all its
tables atomically, so results do not depend on batch boundaries, arrival order or restarts. Deduplication state is
stored in warehouse tables rather than the streaming state store: late rows must never be dropped, so no watermark
could ever expire that state.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contactlake.operators.joins import join_lookup
from contactlake.operators.pruning import narrow_scan
from contactlake.sources.scratch import materialize, scratch_scope
from contactlake.sources.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class StreamSource:
    """A landing directory and its trigger settings. Without an `interval`, the stream reads available files and stops."""

    folder: str
    interval: str | None = None
    max_files_per_batch: int = 1000


def start_stream(
    warehouse: Warehouse,
    name: str,
    source: StreamSource,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    apply_batch: Callable[[DataFrame], object],
) -> StreamingQuery:
    """Start or resume the named stream, checkpointing under the warehouse root. `transform` must be row-wise."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            apply_batch(materialize(batch, "batch", warehouse.spark))

    reader = warehouse.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", source.max_files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest file.
    stream_df = reader.option("maxFileAge", "36500d").parquet(source.folder)
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        transform(stream_df).writeStream.foreachBatch(process_batch).trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    ).start()


def filter_new_rows(
    batch: DataFrame,
    snapshot: Snapshot,
    table: str,
    key_columns: Sequence[str],
    clustered_by: str,
) -> DataFrame:
    """Return the distinct batch rows whose key is not yet in the table, using null-safe equality.

    The table is sorted by `clustered_by`, an integer key column, so the scan is pruned to pages near the batch's values.
    The scanned keys are semi-joined with the batch first, so the table is never the in-memory build side of a join.
    """
    if table not in snapshot:
        return batch.distinct()
    candidate_keys = narrow_scan(snapshot.read(table), batch, clustered_by).select(
        *key_columns
    )
    existing_keys = join_lookup(
        candidate_keys,
        batch.select(*key_columns),
        key_columns,
        "semi",
        nulls_match=True,
    )
    return join_lookup(
        batch.distinct(), existing_keys, key_columns, "anti", nulls_match=True
    )
