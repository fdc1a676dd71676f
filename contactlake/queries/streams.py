"""Queries that run the streaming jobs as a backfill over a stored table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from contactlake.plans.search_table import read_search_table
from contactlake.queries.changes import SECOND_WEEK_START
from contactlake.queries.workspace import (
    create_empty_warehouse,
    create_search_warehouse,
)
from contactlake.sources.scratch import scratch_path
from contactlake.sources.tables import read_table
from contactlake.streaming import changes
from contactlake.streaming.ingest import INGESTED_CONTACTS, start_contact_ingest
from contactlake.streaming.runner import StreamSource


def stream_contact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw contacts and return them cleaned, deduplicated and flagged by whether their place is known."""
    warehouse = create_empty_warehouse(spark)
    entities = read_table(spark, data_dir, "entities")
    _backfill(
        read_table(spark, data_dir, "contacts"),
        partial(start_contact_ingest, warehouse, entities=entities),
    )
    return warehouse.read(INGESTED_CONTACTS)


def stream_search_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the search table from the contact change stream and return it."""
    warehouse = create_search_warehouse(spark, data_dir, with_base=True)
    _backfill(
        read_table(spark, data_dir, "contact_changes"),
        partial(changes.start_search_refresh, warehouse),
    )
    return read_search_table(warehouse.snapshot())


def stream_contacts_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's contact count before and after applying the contact change stream."""
    warehouse = create_empty_warehouse(spark)
    contacts = read_table(spark, data_dir, "contacts")
    start_query = partial(changes.start_place_counts, warehouse, contacts=contacts)
    _backfill(read_table(spark, data_dir, "contact_changes"), start_query)
    return warehouse.read(changes.PLACE_COUNTS)


def stream_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streamed contact changes by hour and change type, including how late they arrived."""
    warehouse = create_empty_warehouse(spark)
    _backfill(
        read_table(spark, data_dir, "contact_changes"),
        partial(changes.start_change_activity, warehouse),
    )
    return warehouse.read(changes.CHANGE_ACTIVITY)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved search alerts triggered by the contact change stream."""
    warehouse = create_empty_warehouse(spark)
    requests, entities = (
        read_table(spark, data_dir, name) for name in ("search_requests", "entities")
    )
    start_query = partial(
        changes.start_search_alerts, warehouse, requests=requests, entities=entities
    )
    _backfill(read_table(spark, data_dir, "contact_changes"), start_query)
    return warehouse.read(changes.ALERTS)


def _backfill(
    df: DataFrame, start_query: Callable[[StreamSource], StreamingQuery]
) -> None:
    """Stream all rows of `df` in two batches. The query stops after the first and resumes from its checkpoint."""
    is_feed = "published_at" in df.columns
    in_first_batch = (
        col("published_at") < SECOND_WEEK_START
        if is_feed
        else xxhash64(*df.columns) < 0
    )
    source = StreamSource(scratch_path(df.sparkSession, "inbox"))
    for in_batch in (in_first_batch, ~in_first_batch):
        df.filter(in_batch).write.mode("append").parquet(source.folder)
        start_query(source).awaitTermination()
