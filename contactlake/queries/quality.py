"""Data quality queries: key violations, referential integrity, invalid rows and duplicate contacts."""

from pyspark.sql import DataFrame, SparkSession

from contactlake.plans import identity, quality
from contactlake.plans.cleaning import (
    read_cleaned,
    read_cleaned_tables,
    read_cleaned_with_duplicates,
)
from contactlake.queries.workspace import create_empty_warehouse


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in primary keys and one-to-one mappings."""
    return quality.find_duplicate_keys(read_cleaned_tables(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find place ids that are referenced by a foreign key but do not exist."""
    return quality.find_orphan_place_ids(read_cleaned_tables(spark, data_dir))


def validate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid contacts and return the quarantined ones with their validation errors."""
    contacts, entities = (
        read_cleaned(spark, data_dir, name) for name in ("contacts", "entities")
    )
    checked_df = quality.check_contacts(contacts, entities)
    return quality.quarantine_invalid_rows(
        create_empty_warehouse(spark), "contacts", checked_df
    )


def validate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid places and return the quarantined ones with their validation errors."""
    checked_df = quality.check_entities(read_cleaned(spark, data_dir, "entities"))
    return quality.quarantine_invalid_rows(
        create_empty_warehouse(spark), "entities", checked_df
    )


def search_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts that the search table drops, keeps once or fans out into multiple rows."""
    return quality.reconcile_search_table(read_cleaned_tables(spark, data_dir))


def relink_orphan_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose places for orphan contacts based on their email domain."""
    contacts, entities = (
        read_cleaned_with_duplicates(spark, data_dir, name)
        for name in ("contacts", "entities")
    )
    return quality.propose_places(contacts, entities)


def dedupe_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record for each contact that was collected again under a new id."""
    return identity.merge_duplicates(
        read_cleaned_with_duplicates(spark, data_dir, "contacts")
    )


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names at the same place that differ by a single typo."""
    return identity.find_name_typos(
        read_cleaned_with_duplicates(spark, data_dir, "contacts")
    )


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each contact id to a person by transitively clustering partially matching records."""
    return identity.cluster_identities(
        read_cleaned_with_duplicates(spark, data_dir, "contacts")
    )
