"""Place-level aggregations of contacts, technologies and the place hierarchy.

Contacts are always aggregated per place before joining, to avoid skew even if one place has a third of all contacts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc, upper

from contactlake.functions.text import null_if_empty
from contactlake.functions.time import to_utc_date
from contactlake.operators.grouping import collect_by_key, concat_by_key, count_distinct
from contactlake.operators.hierarchy import resolve_roots, subtree_totals
from contactlake.operators.joins import flag_key_exists, join_lookup
from contactlake.schemas import Tenant
from contactlake.sources.tables import Tables


def deduplicate_places(entities: DataFrame) -> DataFrame:
    """Return one row per non-null `place_id`, resolving conflicts with each column's maximum non-null value."""
    aggregations = [
        F.max(name).alias(name) for name in entities.columns if name != "place_id"
    ]
    return (
        entities.filter("place_id IS NOT NULL").groupBy("place_id").agg(*aggregations)
    )


def normalize_state(places: DataFrame) -> DataFrame:
    """Uppercase `state_abbr` so that it can be used as a grouping key."""
    return places.withColumn("state_abbr", upper("state_abbr"))


def with_contact_count(
    places: DataFrame, contacts: DataFrame, output_column: str = "contact_count"
) -> DataFrame:
    """Add the number of distinct contact ids at each place, or 0 if there are none."""
    return places.join(
        count_distinct(contacts, ["place_id"], "id", output_column), "place_id", "left"
    ).fillna({output_column: 0})


def with_mapped_flag(
    places: DataFrame, tables: Tables, tenant: Tenant, output_column: str = "is_mapped"
) -> DataFrame:
    """Add a flag indicating whether the tenant has a non-null external id for the place."""
    return flag_key_exists(
        places,
        tables[tenant.table]
        .filter(col(tenant.id_column).isNotNull())
        .select("place_id"),
        output_column,
    )


def summarize_places(tables: Tables) -> DataFrame:
    """Return one summary row per place with its name, contact statistics, and technologies as an array and a string."""
    unique_contacts = (
        tables["contacts"]
        .groupBy("place_id", "id")
        .agg(
            F.max(null_if_empty("emails").isNotNull()).alias("has_email"),
            F.max("created_at").alias("created_at"),
        )
    )
    contact_stats = unique_contacts.groupBy("place_id").agg(
        count("id").alias("contact_count"),
        count_if("has_email").alias("with_email"),
        F.max("created_at").alias("newest_created_at"),
    )
    return (
        deduplicate_places(tables["entities"])
        .select("place_id", "display_name")
        .join(contact_stats, "place_id", "left")
        .join(
            collect_by_key(
                tables["techstacks"], "place_id", "name", "row_no", "tech_list"
            ),
            "place_id",
            "left",
        )
        .join(
            concat_by_key(tables["techstacks"], "place_id", "name", "tech_names"),
            "place_id",
            "left",
        )
        .fillna({"contact_count": 0, "with_email": 0, "tech_names": ""})
    )


def contact_growth(tables: Tables) -> DataFrame:
    """Count contacts by state and the UTC month they first appeared in that state, with a running total."""
    place_states = normalize_state(deduplicate_places(tables["entities"])).select(
        "place_id", "state_abbr"
    )
    listings = (
        tables["contacts"]
        .groupBy("id", "place_id")
        .agg(F.min("created_at").alias("created_at"))
    )
    cumulative_window = Window.partitionBy("state_abbr").orderBy("month_start")
    return (
        join_lookup(listings, place_states, "place_id")
        .groupBy("state_abbr", "id")
        .agg(trunc(to_utc_date(F.min("created_at")), "month").alias("month_start"))
        .filter("month_start IS NOT NULL")
        .groupBy("state_abbr", "month_start")
        .agg(count("*").alias("new_contacts"))
        .withColumn("total_contacts", F.sum("new_contacts").over(cumulative_window))
    )


def resolve_hierarchy(entities: DataFrame) -> DataFrame:
    """Resolve each place's root government and depth, flagging it as `cyclic` if its parent links lead to a cycle."""
    roots = resolve_roots(
        deduplicate_places(entities)
        .select("place_id", "parent_id")
        .toDF("node", "parent")
    )
    return roots.select(
        col("node").alias("place_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        col("root").isNull().alias("cyclic"),
    )


def roll_up_hierarchy(tables: Tables, tenant: Tenant) -> DataFrame:
    """Count the places, contacts and tenant-mapped places in each place's subtree, including the place itself."""
    places = with_contact_count(
        deduplicate_places(tables["entities"]), tables["contacts"], "family_contacts"
    )
    nodes = with_mapped_flag(places, tables, tenant).select(
        col("place_id").alias("node"),
        col("parent_id").alias("parent"),
        lit(1).cast("bigint").alias("family_size"),
        "family_contacts",
        col("is_mapped").cast("bigint").alias("family_mapped"),
    )
    totals = subtree_totals(nodes, ["family_size", "family_contacts", "family_mapped"])
    return totals.withColumnRenamed("node", "place_id")
