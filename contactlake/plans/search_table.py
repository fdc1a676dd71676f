"""The search table: contacts denormalized with their place, its technologies and every tenant's external ids.

Logically it is a five-table join grouped by contact, place and external ids, keeping every technology name.
Computing it that way would fan out each contact by its place's technologies before the shuffle. Instead, each place
is pre-aggregated into a profile, duplicates are tracked as counts, and contacts are joined to the profiles in a
single step.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    flatten,
    lit,
    lower,
    monotonically_increasing_id,
    sort_array,
    when,
)

from contactlake.functions.lexemes import lexemes, merge_lexemes
from contactlake.operators.grouping import count_rows
from contactlake.operators.joins import flag_key_exists, join_lookup, union_all
from contactlake.schemas import BASE_TABLES, LISTING_KEY, TENANTS, Tenant
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import Tables
from contactlake.sources.warehouse import Snapshot, Transaction

type Analyzer = Callable[[Column], Column]

SEARCH_TABLE = "flattened_data"
# Uniquely identifies a stored search row, even among otherwise identical rows.
ROW_KEY = ["contact_id", "row_id"]
LOWERCASE_COLUMNS = ("emails", "title", "display_name", "tech_names")

CONTACT_COLUMNS = ["id", "emails", "title"]
PLACE_COLUMNS = ["display_name", "pop_estimate_2022", "lat", "long"]


def search_rows(
    tables: Tables,
    analyzer: Analyzer | None = lexemes,
    tenants: Sequence[Tenant] = TENANTS,
) -> DataFrame:
    """Denormalize cleaned tables into one row per contact, place and combination of external ids.

    Contacts without a known place are dropped. `tech_names` lists the place's technologies in sorted order, once for
    each contact and entity row merged into the search row. `document` contains the lexemes that `analyzer` produces
    for full-text search, and is omitted if `analyzer` is None.
    """
    id_columns = [tenant.id_column for tenant in tenants]
    group_key = [*CONTACT_COLUMNS, *PLACE_COLUMNS, *id_columns]
    profiles = _build_place_profiles(tables, analyzer, tenants)
    listings = count_rows(tables["contacts"], LISTING_KEY, "contact_rows")

    repeat_count = (col("contact_rows") * col("entity_rows")).cast("int")
    tech_names = when(repeat_count == 1, col("stack")).otherwise(
        sort_array(flatten(array_repeat("stack", repeat_count)))
    )
    unique_place_rows = join_lookup(
        listings, profiles.filter("NOT has_twin"), "place_id"
    ).select(*group_key, tech_names.alias("names"), "tech_lexemes")
    merged_place_rows = (
        join_lookup(listings, profiles.filter("has_twin"), "place_id")
        .groupBy(*group_key)
        .agg(
            sort_array(flatten(collect_list(tech_names))).alias("names"),
            flatten(collect_set("tech_lexemes")).alias("tech_lexemes"),
        )
    )
    rows = unique_place_rows.unionByName(merged_place_rows).select(
        col("id").alias("contact_id"),
        *(lower(name).alias(name) for name in ("emails", "title", "display_name")),
        "pop_estimate_2022",
        "lat",
        "long",
        array_join("names", " ").alias("tech_names"),
        *id_columns,
        "tech_lexemes",
    )
    if analyzer:
        rows = rows.withColumn(
            "document",
            merge_lexemes(analyzer(concat_ws(" ", "emails", "title")), "tech_lexemes"),
        )
    return rows.drop("tech_lexemes")


def filter_by_places(
    tables: Tables, places: Sequence[DataFrame], nulls_match: bool = False
) -> Tables:
    """Filter raw or cleaned base tables to the `place_id`s that occur in any of `places`."""
    place_ids = union_all(df.select("place_id") for df in places).distinct()
    return {
        name: join_lookup(tables[name], place_ids, "place_id", "semi", nulls_match)
        for name in BASE_TABLES
    }


def document_text() -> Column:
    """Return the text of a search row that full-text search covers. The place name is excluded."""
    return concat_ws(
        " ", *(coalesce(name, lit("")) for name in ("emails", "title", "tech_names"))
    )


def join_mappings(
    places: DataFrame, tables: Tables, tenants: Sequence[Tenant] = TENANTS
) -> DataFrame:
    """Left join each tenant's external ids. A place with m ids in one tenant and n in another yields m * n rows."""
    for tenant in tenants:
        places = places.join(tables[tenant.table], "place_id", "left")
    return places


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add the `row_id` of stored search rows. A contact's rows are all written together, so `ROW_KEY` stays unique."""
    return df.withColumn("row_id", monotonically_increasing_id())


def write_search_table(transaction: Transaction, tables: Tables) -> None:
    """Rebuild the stored search table from cleaned tables, dropping its existing indexes."""
    drop_search_table(transaction)
    transaction.replace(SEARCH_TABLE, with_row_ids(search_rows(tables)))


def drop_search_table(transaction: Transaction) -> None:
    """Drop the search table and its indexes, which use its name as a prefix."""
    transaction.drop(
        *[name for name in transaction.entries if name.startswith(SEARCH_TABLE)]
    )


def read_search_table(snapshot: Snapshot) -> DataFrame:
    """Read the stored search table without its `row_id` column."""
    return snapshot.read(SEARCH_TABLE).drop("row_id")


def _build_place_profiles(
    tables: Tables, analyzer: Analyzer | None, tenants: Sequence[Tenant]
) -> DataFrame:
    """Build the place-level attributes that are joined to contacts.

    Search rows do not include `place_id`, so rows from two places can merge if their `PLACE_COLUMNS` are identical.
    Such places are flagged with `has_twin`, and only their contacts need to be grouped after the join.
    """
    entities, techstacks = (
        tables[name].filter("place_id IS NOT NULL")
        for name in ("entities", "techstacks")
    )
    places = count_rows(entities, ["place_id", *PLACE_COLUMNS], "entity_rows")
    duplicate_places = (
        count_rows(places, PLACE_COLUMNS).filter("row_count > 1").drop("row_count")
    )
    tech_by_place = techstacks.groupBy("place_id").agg(
        sort_array(collect_list(lower("name"))).alias("stack")
    )
    empty_array = array().cast("array<string>")
    profiles = (
        flag_key_exists(places, duplicate_places, "has_twin", nulls_match=True)
        .join(tech_by_place, "place_id", "left")
        .withColumn("stack", coalesce("stack", empty_array))
        .withColumn(
            "tech_lexemes",
            analyzer(array_join("stack", " ")) if analyzer else empty_array,
        )
    )
    return materialize(join_mappings(profiles, tables, tenants), "profiles")
