"""Exploratory profiling of a raw delivery, before cleaning or loading."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, zeroifnull

from contactlake.functions.text import email_domain
from contactlake.operators.cleaning import nullify_missing_markers
from contactlake.operators.distributions import density_curve, histogram
from contactlake.operators.grouping import count_rows, value_counts
from contactlake.operators.joins import merge_left, union_all
from contactlake.operators.profiling import (
    column_info,
    describe_all,
    missing_report,
    per_table,
    table_counts,
    top_values,
)
from contactlake.plans.ingest import get_delivery_schema, read_typed
from contactlake.schemas import CORE_TABLES
from contactlake.session import run_concurrently
from contactlake.sources.delivery import Delivery
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import Tables
from contactlake.sources.warehouse import Warehouse

FINDINGS_TABLE = "findings"
POPULATION_COLUMN = "pop_estimate_2022"


def explore(delivery: Delivery, report_warehouse: Warehouse) -> None:
    """Write a profiling report on the raw contacts, places and technologies of a delivery.

    Its tables are `files`, `<dataset>_preview`, `column_types`, `statistics`, `population_density` and `findings`.
    """

    def load_dataset(dataset: str) -> tuple[str, DataFrame]:
        return dataset, materialize(
            nullify_missing_markers(read_typed(delivery, dataset)), dataset
        )

    raw = dict(
        run_concurrently(
            report_warehouse.spark,
            (partial(load_dataset, dataset) for dataset in CORE_TABLES),
        )
    )
    table_builders = {
        "files": delivery.report,
        **{
            f"{name}_preview": partial(
                delivery.head, name, get_delivery_schema(name).names
            )
            for name in raw
        },
        "column_types": partial(per_table, raw, column_info),
        "statistics": partial(describe_all, raw),
        "population_density": partial(
            density_curve, raw["entities"], POPULATION_COLUMN
        ),
        FINDINGS_TABLE: partial(list_findings, raw),
    }
    with report_warehouse.transaction() as transaction:
        transaction.build_all(table_builders)


def list_findings(raw: Tables) -> DataFrame:
    """Union row counts, null counts, frequent values, the population histogram and the contact-place join size."""
    contacts = raw["contacts"]
    entities = raw["entities"]
    frequent_values = top_values(
        contacts.select("title", email_domain("emails")).toDF("top_title", "top_domain")
    )
    null_counts = per_table(raw, missing_report).withColumnRenamed(
        "missing_count", "row_count"
    )
    return union_all(
        [
            _to_findings(table_counts(raw), lit("rows"), col("table_name")),
            _to_findings(
                null_counts, lit("missing"), concat_ws(".", "table_name", "column_name")
            ),
            _to_findings(frequent_values, col("column_name"), col("column_value")),
            _to_findings(
                value_counts(raw["techstacks"], "name"), lit("technology"), col("name")
            ),
            _to_findings(
                histogram(entities, POPULATION_COLUMN),
                lit("histogram"),
                col("bin_no").cast("string"),
            ),
            _to_findings(
                _count_join_rows(contacts, entities), lit("merge"), lit("rows")
            ),
        ]
    )


def _count_join_rows(contacts: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the `row_count` of left-joining contacts to entities from per-key counts, without running the full join."""
    entity_counts = count_rows(entities, ["place_id"], "partners")
    counts_per_place = merge_left(
        count_rows(contacts, ["place_id"]), entity_counts, "place_id"
    ).fillna({"partners": 1})
    return counts_per_place.agg(
        zeroifnull(F.sum(col("row_count") * col("partners"))).alias("row_count")
    )


def _to_findings(counts: DataFrame, section: Column, item: Column) -> DataFrame:
    return counts.select(
        section.alias("section"), item.alias("item"), col("row_count").alias("amount")
    )
