"""Queries that clean the base tables."""

from pyspark.sql import DataFrame, SparkSession

from contactlake.operators.ordering import add_surrogate_id
from contactlake.operators.profiling import per_table
from contactlake.plans.cleaning import (
    audit_cleaning,
    read_cleaned,
    read_cleaned_tables,
    union_mappings,
)
from contactlake.schemas import MAPPING_TABLES
from contactlake.sources.csv_export import read_csv, write_csv
from contactlake.sources.scratch import scratch_path
from contactlake.sources.tables import read_tables


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed, deduplicated contacts with missing-value markers nulled and `created_at` as a timestamp."""
    return read_cleaned(spark, data_dir, "contacts")


def clean_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed, deduplicated places with missing-value markers nulled."""
    return read_cleaned(spark, data_dir, "entities")


def clean_techstacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed technology rows with missing-value markers nulled, keeping the first of any duplicates."""
    return read_cleaned(spark, data_dir, "techstacks")


def clean_crm_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all tenants' cleaned mappings from external ids to places."""
    return union_mappings(read_cleaned_tables(spark, data_dir, MAPPING_TABLES))


def number_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned contacts with a gapless surrogate key, `listing_no`, since `id` is not unique."""
    contacts = read_cleaned(spark, data_dir, "contacts")
    return add_surrogate_id(contacts, "listing_no", order_by=contacts.columns)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cleaning changes the values in each string column of the base tables."""
    return per_table(read_tables(spark, data_dir), audit_cleaning)


def export_contacts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned contacts as CSV and read the files back."""
    contacts = read_cleaned(spark, data_dir, "contacts")
    export_dir = scratch_path(spark, "export")
    write_csv(contacts, export_dir, mode="overwrite")
    return read_csv(spark, export_dir, contacts.schema)
