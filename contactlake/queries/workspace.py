"""Temporary directories and warehouses used by the built-in queries."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from contactlake.plans.cleaning import read_cleaned_tables
from contactlake.plans.indexes import write_indexes
from contactlake.plans.search_table import write_search_table
from contactlake.schemas import BASE_TABLES
from contactlake.sources.csv_lines import ARCHIVE_TABLE, unpack_archive
from contactlake.sources.scratch import scratch_path
from contactlake.sources.tables import read_table
from contactlake.sources.warehouse import Warehouse


def restore_delivery_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived delivery into a temporary directory and return its path."""
    delivery_dir = scratch_path(spark, "delivery")
    unpack_archive(read_table(spark, data_dir, ARCHIVE_TABLE), delivery_dir)
    return delivery_dir


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a temporary warehouse with no tables."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_base_warehouse(
    spark: SparkSession, data_dir: str, table_names: Iterable[str] = BASE_TABLES
) -> Warehouse:
    """Create a temporary warehouse containing the given base tables, cleaned."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.replace_all(read_cleaned_tables(spark, data_dir, table_names))
    return warehouse


def create_search_warehouse(
    spark: SparkSession,
    data_dir: str,
    with_base: bool = False,
    indexes: Iterable[str] = (),
) -> Warehouse:
    """Create a temporary warehouse containing the search table and, optionally, the base tables and given indexes."""
    warehouse = (
        create_base_warehouse(spark, data_dir)
        if with_base
        else create_empty_warehouse(spark)
    )
    with warehouse.transaction() as transaction:
        write_search_table(
            transaction,
            (
                transaction.read_all()
                if with_base
                else read_cleaned_tables(spark, data_dir)
            ),
        )
        write_indexes(transaction, indexes)
    return warehouse
