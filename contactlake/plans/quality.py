"""Data quality checks for the uniqueness, foreign key and value constraints that are not enforced on load."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    lower,
    size,
    when,
)

from contactlake.functions.geo import is_valid_coordinate
from contactlake.functions.text import email_domain, is_valid_email_list, extract_host
from contactlake.operators.grouping import (
    find_duplicate_values,
    value_counts,
    fill_missing_counts,
)
from contactlake.operators.joins import flag_key_exists, join_lookup, union_all
from contactlake.plans.search_table import CONTACT_COLUMNS, PLACE_COLUMNS, join_mappings
from contactlake.schemas import MAPPING_TABLES, TENANTS
from contactlake.sources.tables import Tables
from contactlake.sources.warehouse import Warehouse

UNIQUE_COLUMNS = [
    ("contacts", "id"),
    ("entities", "place_id"),
    *(
        (tenant.table, column)
        for tenant in TENANTS
        for column in (tenant.id_column, "place_id")
    ),
]
PLACE_FOREIGN_KEYS = [
    *((table, "place_id") for table in ("contacts", "techstacks", *MAPPING_TABLES)),
    ("entities", "parent_id"),
]


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Return the duplicate values in columns that should be unique."""
    return union_all(
        find_duplicate_values(tables[table], column).select(
            *_label_columns(table, column),
            col(column).cast("string").alias("key_value"),
            "row_count",
        )
        for table, column in UNIQUE_COLUMNS
    )


def find_orphan_place_ids(tables: Tables) -> DataFrame:
    """Return the place ids that are referenced by a foreign key but missing from `entities`."""
    references = union_all(
        value_counts(tables[table], column).select(
            *_label_columns(table, column), col(column).alias("place_id"), "row_count"
        )
        for table, column in PLACE_FOREIGN_KEYS
    )
    orphans = join_lookup(
        references, _distinct_place_ids(tables["entities"]), "place_id", "anti"
    )
    return orphans.withColumnRenamed("place_id", "missing_place_id")


def check_contacts(contacts: DataFrame, entities: DataFrame) -> DataFrame:
    """Validate contacts, adding a `problems` column with the sorted names of the rules each row fails."""
    flagged = _flag_duplicates(contacts, "id")
    rules = {
        "bad_email": ~is_valid_email_list(col("emails")),
        "no_created_at": col("created_at").isNull(),
        "repeated_id": col("is_repeated"),
        "unknown_place": ~col("is_placed"),
    }
    return flag_key_exists(flagged, _distinct_place_ids(entities), "is_placed").select(
        *contacts.columns, _failed_rules(rules)
    )


def check_entities(entities: DataFrame) -> DataFrame:
    """Validate entities, adding a `problems` column with the sorted names of the rules each row fails."""
    flagged = _flag_duplicates(entities, "place_id")
    lat, long, place_id, parent_id = map(col, ("lat", "long", "place_id", "parent_id"))
    rules = {
        "bad_coordinates": (lat.isNull() != long.isNull())
        | ~is_valid_coordinate(lat, long),
        "bad_parent": parent_id.isNotNull()
        & ((parent_id == place_id) | ~col("has_parent")),
        "bad_population": col("pop_estimate_2022") < 0,
        "no_place_id": place_id.isNull(),
        "repeated_place_id": col("is_repeated"),
    }
    with_parent_flag = flag_key_exists(
        flagged, _distinct_place_ids(entities).toDF("parent_id"), "has_parent"
    )
    return with_parent_flag.select(*entities.columns, _failed_rules(rules))


def quarantine_invalid_rows(
    warehouse: Warehouse, name: str, checked: DataFrame
) -> DataFrame:
    """Write valid rows to `<name>_accepted` and invalid rows to `<name>_quarantine`, and return the latter."""
    accepted_table = f"{name}_accepted"
    quarantine_table = f"{name}_quarantine"
    destination = when(size("problems") == 0, accepted_table).otherwise(
        quarantine_table
    )
    schemas = {
        accepted_table: checked.drop("problems").schema,
        quarantine_table: checked.schema,
    }
    with warehouse.transaction() as transaction:
        transaction.route(checked, destination, schemas)
    return warehouse.read(quarantine_table)


def reconcile_search_table(tables: Tables) -> DataFrame:
    """Count the contact ids that the search table fans out, keeps once, or drops for a null or unknown place."""
    places = join_mappings(
        tables["entities"].select("place_id", *PLACE_COLUMNS).distinct(), tables
    )
    listings = tables["contacts"].select(*CONTACT_COLUMNS, "place_id").distinct()
    counts_by_id = (
        join_lookup(
            listings, places.withColumn("is_found", lit(True)), "place_id", "left"
        )
        .withColumn("is_placed", col("place_id").isNotNull())
        .drop("place_id")
        .distinct()
        .groupBy("id")
        .agg(
            count("is_found").alias("row_count"),
            bool_or("is_placed").alias("is_placed"),
        )
    )
    outcomes = {
        "multiplied": col("row_count") > 1,
        "single": col("row_count") == 1,
        "unknown_place": col("is_placed"),
        "no_place": ~col("is_placed"),
    }
    first_matching_outcome = coalesce(
        *(when(condition, outcome) for outcome, condition in outcomes.items())
    )
    totals = counts_by_id.groupBy(first_matching_outcome.alias("outcome")).agg(
        count("*").alias("contact_count"), F.sum("row_count").alias("search_rows")
    )
    return fill_missing_counts(totals, "outcome", outcomes)


def propose_places(contacts: DataFrame, entities: DataFrame) -> DataFrame:
    """Match contacts without a known place to places by comparing their email domain with the place's URL host.

    Return the number of candidate places, and the proposed place id if there is exactly one candidate.
    """
    orphans = (
        join_lookup(
            contacts.select("id", "place_id", "emails"),
            _distinct_place_ids(entities),
            "place_id",
            "anti",
        )
        .filter(col("emails").contains("@"))
        .select("id", lower(email_domain("emails")).alias("email_domain"))
        .filter("email_domain != ''")
        .distinct()
    )
    hosts = (
        entities.select(extract_host("url").alias("email_domain"), "place_id")
        .dropna()
        .distinct()
    )
    candidates_by_domain = hosts.groupBy("email_domain").agg(
        count("*").alias("candidates"),
        when(count("*") == 1, F.min("place_id")).alias("proposed_place_id"),
    )
    return join_lookup(orphans, candidates_by_domain, "email_domain", "left").fillna(
        {"candidates": 0}
    )


def _distinct_place_ids(entities: DataFrame) -> DataFrame:
    return entities.select("place_id").distinct()


def _flag_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add an `is_repeated` flag for rows with a duplicate key.

    The duplicate keys never include null, so a null-safe join gives the same result. It also avoids a not-null filter,
    which lets both sides of the join share their input.
    """
    return flag_key_exists(
        df, find_duplicate_values(df, key).select(key), "is_repeated", nulls_match=True
    )


def _label_columns(table: str, column: str) -> list[Column]:
    return [lit(table).alias("table_name"), lit(column).alias("column_name")]


def _failed_rules(rules: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(rules[name], name) for name in sorted(rules)))
    ).alias("problems")
