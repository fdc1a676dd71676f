"""Clean raw tables and audit the effects of cleaning."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from contactlake.functions.text import trim_whitespace, null_if_marker
from contactlake.operators.cleaning import (
    drop_duplicates,
    lowercase_columns,
    nullify_missing_markers,
    parse_timestamp,
    text_columns,
    trim_strings,
)
from contactlake.operators.grouping import count_rows, fill_missing_counts
from contactlake.operators.joins import union_all
from contactlake.operators.ordering import add_surrogate_id
from contactlake.schemas import BASE_TABLES, CHANGE_HEADER, LISTING_KEY, TENANTS, Tenant
from contactlake.sources.tables import Tables, read_table

_CLEANING_OUTCOMES = (
    "null_values",
    "marker_values",
    "unparsed_values",
    "blank_values",
    "trimmed_values",
    "intact_values",
)


def clean_values(raw: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Replace missing-value markers with null, then trim strings and parse `created_at` in a table or change feed.

    Not idempotent: `' NA '` is trimmed to `'NA'`, which a second pass would treat as a missing-value marker.
    """
    skipped_columns = [*CHANGE_HEADER.names, "created_at", *exclude]
    trimmed_df = trim_strings(
        nullify_missing_markers(raw, skipped_columns), skipped_columns
    )
    return (
        parse_timestamp(trimmed_df, "created_at")
        if "created_at" in set(text_columns(raw)).difference(exclude)
        else trimmed_df
    )


def clean_table(raw: DataFrame) -> DataFrame:
    """Clean values and deduplicate rows, keeping the lowest `row_no` if that column exists.

    Contacts are repartitioned by `LISTING_KEY` so that the search table's aggregation can reuse the same shuffle.
    """
    if set(LISTING_KEY) <= set(raw.columns):
        partitioned_df = clean_values(
            raw, exclude=set(raw.columns).difference(LISTING_KEY)
        ).repartition(*LISTING_KEY)
        return drop_duplicates(clean_values(partitioned_df, exclude=LISTING_KEY))
    return drop_duplicates(
        clean_values(raw), "row_no" if "row_no" in raw.columns else None
    )


def clean_tables(raw: Tables) -> Tables:
    """Clean each table. Contacts without ids are assigned surrogate ids first, so their duplicates are retained."""
    tables = {name: lowercase_columns(table) for name, table in raw.items()}
    if "contacts" in tables:
        tables["contacts"] = add_surrogate_id(tables["contacts"])
    return {name: clean_table(table) for name, table in tables.items()}


def read_cleaned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and clean one table from a data directory."""
    return clean_table(read_table(spark, data_dir, name))


def read_cleaned_with_duplicates(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table or change feed and clean its values. Avoids the deduplication shuffle when duplicates are harmless."""
    return clean_values(read_table(spark, data_dir, name))


def read_cleaned_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = BASE_TABLES
) -> Tables:
    """Read and clean the named tables from a data directory."""
    return {name: read_cleaned(spark, data_dir, name) for name in names}


def union_mappings(tables: Tables, tenants: Sequence[Tenant] = TENANTS) -> DataFrame:
    """Union the tenants' mappings into one DataFrame of `tenant`, `external_id` and `place_id`."""
    return union_all(
        tables[tenant.table].select(
            lit(tenant.name).alias("tenant"),
            col(tenant.id_column).alias("external_id"),
            "place_id",
        )
        for tenant in tenants
    )


def audit_cleaning(raw: DataFrame) -> DataFrame:
    """Count each string column's values by cleaning outcome: null, marker, unparsed, blank, trimmed or intact."""
    column_names = text_columns(raw)
    if "created_at" in column_names:
        raw = parse_timestamp(raw.withColumn("_parsed", col("created_at")), "_parsed")
    combination_counts = count_rows(
        raw.select(*(_classify_outcome(name).alias(name) for name in column_names)),
        column_names,
    )
    outcome_counts = [
        F.sum(when(col("outcome") == index, col("row_count"))).alias(label)
        for index, label in enumerate(_CLEANING_OUTCOMES)
    ]
    totals = (
        combination_counts.unpivot("row_count", column_names, "column_name", "outcome")
        .groupBy("column_name")
        .agg(*outcome_counts)
    )
    return fill_missing_counts(totals, "column_name", column_names)


def _classify_outcome(column_name: str) -> Column:
    """Return the index of the first entry in `_CLEANING_OUTCOMES` that applies to the value."""
    is_unparsed = col("_parsed").isNull() if column_name == "created_at" else lit(False)
    raw_value = col(column_name)
    trimmed_value = trim_whitespace(column_name)
    conditions = [
        raw_value.isNull(),
        null_if_marker(column_name).isNull(),
        is_unparsed,
        trimmed_value == "",
        trimmed_value != raw_value,
    ]
    return coalesce(
        *(when(condition, index) for index, condition in enumerate(conditions)),
        lit(len(conditions))
    )
