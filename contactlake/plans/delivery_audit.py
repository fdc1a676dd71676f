"""Reconcile expected datasets with delivered files so that a load never silently skips an input."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    size,
    sort_array,
    when,
    zeroifnull,
)

from contactlake.operators.profiling import table_counts
from contactlake.plans.ingest import ingest_all
from contactlake.schemas import BASE_TABLES
from contactlake.sources.delivery import Delivery
from contactlake.sources.tables import create_inline_table

logger = logging.getLogger(__name__)

# The search table is empty if either of these datasets has no rows.
REQUIRED_SEARCH_DATASETS = ("contacts", "entities")


def get_dataset_statuses(
    delivery: Delivery, expected_datasets: Collection[str] = BASE_TABLES
) -> DataFrame:
    """Return the `status`, file count, unreadable files and readable record count per expected or delivered dataset."""
    unreadable_files = sort_array(
        collect_list(when(col("status") != "ok", col("file_id")))
    )
    expected_df = create_inline_table(
        delivery.spark,
        [(name, True) for name in expected_datasets],
        "dataset string, is_expected boolean",
    )
    status = (
        when(count("is_expected") == 0, "unexpected")
        .when(count("file_id") == 0, "absent")
        .when(count("file_id") == size(unreadable_files), "unreadable")
        .when(F.sum("row_count") == 0, "empty")
        .when(size(unreadable_files) > 0, "partial")
        .otherwise("complete")
    )
    return (
        delivery.report()
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            status.alias("status"),
            count("file_id").alias("file_count"),
            unreadable_files.alias("unreadable_files"),
            zeroifnull(F.sum("row_count")).alias("record_count"),
        )
    )


def log_dataset_issues(
    delivery: Delivery, expected_datasets: Collection[str] = BASE_TABLES
) -> list[str]:
    """Log each dataset that is unexpected or has no rows, and return those whose lack leaves nothing to search."""
    blocking_datasets = []
    for dataset, status in sorted(
        get_dataset_statuses(delivery, expected_datasets)
        .select("dataset", "status")
        .collect()
    ):
        if status == "unexpected":
            logger.warning("The dataset %s is not expected and is not loaded", dataset)
        elif status not in ("partial", "complete"):
            logger.warning("The dataset %s has no rows: %s", dataset, status)
            blocking_datasets += (
                [dataset] if dataset in REQUIRED_SEARCH_DATASETS else []
            )
    if blocking_datasets:
        logger.error(
            "Without rows of %s there is nothing to search",
            " and ".join(blocking_datasets),
        )
    return blocking_datasets


def audit(
    delivery: Delivery, expected_datasets: Collection[str] = BASE_TABLES
) -> DataFrame:
    """Log dataset issues and return each dataset's status with the number of rows a refresh would store."""
    log_dataset_issues(delivery, expected_datasets)
    stored_counts = (
        table_counts(ingest_all(delivery))
        .select("table_name", "row_count")
        .toDF("dataset", "stored_rows")
    )
    blocks_search = col("dataset").isin(*REQUIRED_SEARCH_DATASETS) & (
        col("stored_rows") == 0
    )
    statuses = get_dataset_statuses(delivery, expected_datasets).join(
        stored_counts, "dataset", "left"
    )
    return statuses.withColumn("blocks_search", blocks_search)
