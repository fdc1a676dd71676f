"""Queries that apply change feeds and partial deliveries to warehouse tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from contactlake.operators.grouping import count_rows
from contactlake.operators.joins import join_lookup, union_all
from contactlake.plans import crm, incremental
from contactlake.plans.cleaning import read_cleaned_with_duplicates
from contactlake.plans.history import HISTORY_TABLE, build_contact_history
from contactlake.plans.indexes import TEXT_INDEX
from contactlake.plans.ingest import ingest
from contactlake.plans.refresh import refresh_from_tables
from contactlake.plans.saved_searches import answer_requests
from contactlake.plans.search_table import read_search_table
from contactlake.queries.deliveries import ingest_entities_csv
from contactlake.queries.workspace import (
    create_base_warehouse,
    create_empty_warehouse,
    create_search_warehouse,
)
from contactlake.schemas import FEEDS, MAPPING_FEED, MAPPING_TABLES, TENANTS, Tenant
from contactlake.sources.delivery import Delivery
from contactlake.sources.scratch import scratch_path
from contactlake.sources.tables import Tables, read_table

# The archived delivery is a snapshot of its tables as of the start of the change feeds.
FEEDS_START = datetime(2025, 1, 1, tzinfo=UTC)
SECOND_WEEK_START = datetime(2025, 1, 8, tzinfo=UTC)


def merge_contact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the contact change feed into the contacts table in daily batches and return the table."""
    warehouse = create_base_warehouse(spark, data_dir, ["contacts"])
    incremental.apply_daily(
        warehouse,
        "contacts",
        read_cleaned_with_duplicates(spark, data_dir, "contact_changes"),
    )
    return warehouse.read("contacts")


def merge_techstack_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the technology change feed into the techstacks table and report kept, adopted and dropped technologies."""
    feed = read_cleaned_with_duplicates(spark, data_dir, "techstack_changes")
    update = incremental.apply_changes(
        create_base_warehouse(spark, data_dir, ["techstacks"]), {"techstacks": feed}
    )
    return incremental.stack_changes(update, feed)


def upsert_entity_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered places into the entities table and return it with each place's upsert status."""
    warehouse = create_base_warehouse(spark, data_dir, ["entities"])
    [statuses] = incremental.upsert(
        warehouse, {"entities": ingest_entities_csv(spark, data_dir)}, FEEDS_START
    ).values()
    return join_lookup(warehouse.read("entities"), statuses, "place_id", "left").fillna(
        {"status": "untouched"}
    )


def upsert_mapping_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered mappings and return all stored mappings with their upsert status and search row count."""
    warehouse = create_search_warehouse(spark, data_dir, with_base=True)
    delivery = Delivery.open(spark, data_dir, MAPPING_TABLES)
    statuses = incremental.upsert(
        warehouse,
        {name: ingest(delivery, name) for name in MAPPING_TABLES},
        FEEDS_START,
    )
    snapshot = warehouse.snapshot()

    def build_tenant_report(tenant: Tenant) -> DataFrame:
        row_counts = count_rows(
            read_search_table(snapshot), [tenant.id_column], "search_rows"
        )
        status_and_counts = statuses[tenant.table].join(
            row_counts, tenant.id_column, "full"
        )
        mappings = join_lookup(
            snapshot.read(tenant.table), status_and_counts, tenant.id_column, "left"
        )
        return mappings.select(lit(tenant.name).alias("tenant"), "*").withColumnRenamed(
            tenant.id_column, "external_id"
        )

    return union_all(map(build_tenant_report, TENANTS)).fillna(
        {"status": "untouched", "search_rows": 0}
    )


def merge_mapping_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mapping feed to the mappings and search table in weekly batches and return the search table."""
    return _merge_feeds_into_search_table(spark, data_dir, MAPPING_FEED)


def incremental_search_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the search table from the contact, place and technology feeds in weekly batches and return it."""
    return _merge_feeds_into_search_table(spark, data_dir, *FEEDS.values())


def incremental_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the text index from the three core feeds and return the added and removed entries."""
    warehouse = create_search_warehouse(
        spark, data_dir, with_base=True, indexes=[TEXT_INDEX]
    )
    feeds = incremental.read_feeds(spark, data_dir, list(FEEDS.values()))
    return incremental.index_changes(incremental.apply_changes(warehouse, feeds))


def compact_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and compact each weekly batch of all feeds, replay the first batch, and return the search table."""
    warehouse = create_search_warehouse(
        spark, data_dir, with_base=True, indexes=[TEXT_INDEX]
    )
    batches = _split_by_week(incremental.read_feeds(spark, data_dir))
    for batch in batches:
        incremental.apply_changes(warehouse, batch)
        incremental.compact(warehouse)
    return read_search_table(incremental.apply_changes(warehouse, batches[0]).after)


def sync_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches using the indexes, before and after applying all feeds to every warehouse table."""
    warehouse = create_empty_warehouse(spark)
    requests = read_table(spark, data_dir, "search_requests")
    refresh_from_tables(warehouse, data_dir)
    before = answer_requests(warehouse.snapshot(), requests).withColumnRenamed(
        "matches", "matches_before"
    )
    for batch in _split_by_week(incremental.read_feeds(spark, data_dir)):
        incremental.apply_changes(warehouse, batch)
    return before.drop("preview_ids").join(
        answer_requests(warehouse.snapshot(), requests), ["request_id", "valid"]
    )


def export_tenant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all feeds, export each tenant's added, updated and removed contacts, and read the exports back."""
    warehouse = create_search_warehouse(spark, data_dir, with_base=True)
    export_dir = scratch_path(spark, "exports")
    update = incremental.apply_changes(
        warehouse, incremental.read_feeds(spark, data_dir)
    )
    for tenant in TENANTS:
        crm.export_changes(update, tenant, export_dir)
    return crm.read_exports(spark, export_dir, crm.CHANGES_TABLE)


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each contact's place, title and emails."""
    contacts, feed = (
        read_cleaned_with_duplicates(spark, data_dir, name)
        for name in ("contacts", "contact_changes")
    )
    warehouse = create_empty_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.replace(HISTORY_TABLE, build_contact_history(contacts, feed))
    return warehouse.read(HISTORY_TABLE)


def _merge_feeds_into_search_table(
    spark: SparkSession, data_dir: str, *feed_names: str
) -> DataFrame:
    warehouse = create_search_warehouse(spark, data_dir, with_base=True)
    for batch in _split_by_week(incremental.read_feeds(spark, data_dir, feed_names)):
        incremental.apply_changes(warehouse, batch)
    return read_search_table(warehouse.snapshot())


def _split_by_week(feeds: Tables) -> list[Tables]:
    """Split the feeds into two batches: changes published in the first week, and all later changes."""
    in_first_week = col("published_at") < SECOND_WEEK_START
    return [
        {name: feed.filter(in_batch) for name, feed in feeds.items()}
        for in_batch in (in_first_week, ~in_first_week)
    ]
