"""Queries that read the CSV delivery archived in the data directory's `csv_lines` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from contactlake.plans.cleaning import union_mappings
from contactlake.plans.delivery_audit import audit
from contactlake.plans.exploration import FINDINGS_TABLE, explore
from contactlake.plans.ingest import (
    infer_file_types,
    ingest,
    read_inferred,
    seed_empty_mappings,
)
from contactlake.queries.workspace import create_empty_warehouse, restore_delivery_files
from contactlake.schemas import BASE_TABLES, CORE_TABLES, MAPPING_TABLES, TENANTS
from contactlake.sources.delivery import Delivery
from contactlake.sources.scratch import scratch_path


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's status, record count and column names."""
    return Delivery.open(spark, restore_delivery_files(spark, data_dir)).report()


def audit_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of the delivered base tables and CRM accounts, and whether search would work."""
    return audit(
        Delivery.open(spark, restore_delivery_files(spark, data_dir)),
        [*BASE_TABLES, "crm_accounts"],
    )


def ingest_contacts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered contacts, typed, cleaned and numbered in file order."""
    return ingest(Delivery.open(spark, data_dir, ["contacts"]), "contacts")


def ingest_entities_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered places as one typed and cleaned table, even if the file headers differ."""
    return ingest(Delivery.open(spark, data_dir, ["entities"]), "entities")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each delivered file from all of its values."""
    return infer_file_types(Delivery.open(spark, data_dir))


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered contacts with an inferred schema, including any undeclared columns."""
    return read_inferred(Delivery.open(spark, data_dir, ["contacts"]), "contacts")


def seed_crm_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's delivered mapping, replacing an empty one with five sampled places flagged as `seeded`."""
    datasets = ["entities", *MAPPING_TABLES]
    delivery = Delivery.open(spark, data_dir, datasets)
    tables = {dataset: ingest(delivery, dataset) for dataset in datasets}
    seeded = seed_empty_mappings(tables, scratch_path(spark, "mappings"))
    is_seeded = col("tenant").isin(
        [tenant.name for tenant in TENANTS if tenant.table in seeded]
    )
    return union_mappings(tables | seeded).withColumn("seeded", is_seeded)


def explore_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report on the raw delivery and return its findings."""
    report_warehouse = create_empty_warehouse(spark)
    explore(Delivery.open(spark, data_dir, CORE_TABLES), report_warehouse)
    return report_warehouse.read(FINDINGS_TABLE)
