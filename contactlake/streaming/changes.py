"""Streaming consumers of the contact change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from contactlake.functions.time import MICROS_PER_SECOND, floor_divide
from contactlake.operators.grouping import count_rows
from contactlake.operators.joins import join_lookup
from contactlake.plans.cleaning import clean_values
from contactlake.plans.incremental import apply_changes
from contactlake.plans.searches import (
    CONTACT_TEXT_FIELDS,
    compile_requests,
    filter_contact_text_requests,
    scan_matches,
)
from contactlake.schemas import CHANGE_HEADER, RAW_SCHEMAS
from contactlake.sources.scratch import materialize
from contactlake.sources.warehouse import Warehouse
from contactlake.streaming.runner import StreamSource, start_stream, filter_new_rows

CONTACT_PLACES = "contact_places"
PLACE_COUNTS = "contacts_per_place"
COUNTED_CHANGES = "counted_changes"
CHANGE_ACTIVITY = "change_activity"
ALERTS = "search_alerts"

_FEED = RAW_SCHEMAS["contact_changes"]


def start_search_refresh(warehouse: Warehouse, inbox: StreamSource) -> StreamingQuery:
    """Merge each micro-batch into the contacts table and rebuild search rows and postings for the changed contacts only."""

    def merge_batch(batch: DataFrame) -> None:
        apply_changes(warehouse, {"contacts": batch})

    return start_stream(
        warehouse, "search_refresh", inbox, _FEED, clean_values, merge_batch
    )


def start_place_counts(
    warehouse: Warehouse, inbox: StreamSource, contacts: DataFrame
) -> StreamingQuery:
    """Incrementally maintain `contacts_per_place`. `contacts` seeds the initial counts on the first run only."""
    if PLACE_COUNTS not in warehouse.snapshot():
        with warehouse.transaction() as init_transaction:
            init_transaction.replace(
                CONTACT_PLACES, contacts.select("id", "place_id").distinct()
            )
            counts = count_rows(
                init_transaction.read(CONTACT_PLACES).dropna(),
                ["place_id"],
                "contacts_before",
            )
            init_transaction.replace(
                PLACE_COUNTS, counts.withColumn("contacts_now", col("contacts_before"))
            )

    def update_counts(batch: DataFrame) -> None:
        with warehouse.transaction() as transaction:
            previous_rows = transaction.read(CONTACT_PLACES)
            changed_ids, added_rows = transaction.merge(CONTACT_PLACES, batch, ["id"])
            removed_rows = join_lookup(previous_rows, changed_ids, "id", "semi")
            deltas = added_rows.withColumn("step", lit(1)).unionByName(
                removed_rows.withColumn("step", lit(-1))
            )
            net_deltas = materialize(
                deltas.groupBy("place_id").agg(F.sum("step").alias("net")).dropna(),
                "net",
            )
            existing_counts = join_lookup(
                transaction.read(PLACE_COUNTS),
                net_deltas.select("place_id"),
                "place_id",
                "semi",
            )
            updated_counts = (
                net_deltas.join(existing_counts, "place_id", "left")
                .fillna(0)
                .selectExpr(
                    "place_id", "contacts_before", "contacts_now + net AS contacts_now"
                )
            )
            nonzero_counts = updated_counts.filter(
                "contacts_before > 0 OR contacts_now > 0"
            )
            transaction.replace_keys(
                PLACE_COUNTS, net_deltas.select("place_id"), nonzero_counts
            )

    return start_stream(
        warehouse, "place_counts", inbox, _FEED, _drop_text_columns, update_counts
    )


def start_change_activity(
    warehouse: Warehouse, inbox: StreamSource, late_after_seconds: int = 600
) -> StreamingQuery:
    """Incrementally maintain `change_activity`: change count, late count and maximum delay per UTC hour and operation."""
    delay_micros = unix_micros("published_at") - unix_micros("changed_at")

    def update_activity(batch: DataFrame) -> None:
        with warehouse.transaction() as transaction:
            new_rows = materialize(
                filter_new_rows(
                    batch, transaction, COUNTED_CHANGES, ["change_id"], "change_id"
                ),
                "new",
            )
            metrics = new_rows.select(
                window("changed_at", "1 hour")["start"].alias("hour_start"),
                "op",
                lit(1).alias("change_count"),
                (delay_micros > late_after_seconds * MICROS_PER_SECOND)
                .cast("int")
                .alias("late_count"),
                floor_divide(delay_micros, MICROS_PER_SECOND).alias(
                    "max_delay_seconds"
                ),
            )
            if CHANGE_ACTIVITY in transaction:
                metrics = metrics.unionByName(transaction.read(CHANGE_ACTIVITY))
            hourly_metrics = metrics.groupBy("hour_start", "op").agg(
                F.sum("change_count").alias("change_count"),
                F.sum("late_count").alias("late_count"),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
            transaction.replace(CHANGE_ACTIVITY, hourly_metrics)
            transaction.append(
                COUNTED_CHANGES, new_rows.select("change_id"), sort_by="change_id"
            )

    return start_stream(
        warehouse, "change_activity", inbox, _FEED, _drop_text_columns, update_activity
    )


def start_search_alerts(
    warehouse: Warehouse, inbox: StreamSource, requests: DataFrame, entities: DataFrame
) -> StreamingQuery:
    """Append one row to `search_alerts` per match between a change at a known place and a saved title or email search."""

    def append_alerts(batch: DataFrame) -> None:
        compiled = compile_requests(filter_contact_text_requests(requests))
        matches = compiled.per_request(
            scan_matches(
                batch, compiled.searches, batch.drop(*CONTACT_TEXT_FIELDS).columns
            )
        )
        valid_matches = materialize(
            join_lookup(
                matches, entities.select("place_id").distinct(), "place_id", "semi"
            ),
            "hits",
        )
        with warehouse.transaction() as transaction:
            new_alerts = filter_new_rows(
                valid_matches,
                transaction,
                ALERTS,
                ["request_id", "change_id"],
                "change_id",
            )
            transaction.append(ALERTS, new_alerts, sort_by="change_id")

    return start_stream(
        warehouse,
        "search_alerts",
        inbox,
        _FEED,
        _select_searchable_contacts,
        append_alerts,
    )


def _drop_text_columns(feed: DataFrame) -> DataFrame:
    return feed.select(*CHANGE_HEADER.names, "id", "place_id")


def _select_searchable_contacts(feed: DataFrame) -> DataFrame:
    text_columns = [lower(name).alias(name) for name in CONTACT_TEXT_FIELDS]
    upserts = clean_values(feed).filter("op != 'delete'")
    return upserts.select(
        "change_id",
        col("id").alias("contact_id"),
        "place_id",
        "changed_at",
        *text_columns
    )
