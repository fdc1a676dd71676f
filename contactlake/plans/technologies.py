"""Technology adoption by place and state, and frequently co-occurring technologies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lower, zeroifnull

from contactlake.operators.grouping import count_rows
from contactlake.operators.itemsets import frequent_itemsets
from contactlake.operators.joins import join_lookup
from contactlake.plans.places import (
    deduplicate_places,
    with_contact_count,
    normalize_state,
)
from contactlake.sources.tables import Tables


def place_technologies(techstacks: DataFrame) -> DataFrame:
    """Return each place's distinct, lowercased, non-empty `technology` names with the first `row_no` of each."""
    valid_rows = techstacks.filter("place_id IS NOT NULL AND name != ''")
    return valid_rows.groupBy("place_id", lower("name").alias("technology")).agg(
        F.min("row_no").alias("row_no")
    )


def adoption_by_state(tables: Tables) -> DataFrame:
    """Return the place count, adoption share, contact count and rank of each technology within each state."""
    places = normalize_state(deduplicate_places(tables["entities"])).select(
        "place_id", "state_abbr"
    )
    places_with_counts = with_contact_count(places, tables["contacts"])
    adoption = (
        join_lookup(
            place_technologies(tables["techstacks"]), places_with_counts, "place_id"
        )
        .groupBy("state_abbr", "technology")
        .agg(
            count("*").alias("place_count"),
            F.sum("contact_count").alias("contact_count"),
        )
    )
    # Rank the few distinct counts per state, so that no single task has to sort all of a state's technologies.
    preceding_window = (
        Window.partitionBy("state_abbr")
        .orderBy(desc("place_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = count_rows(adoption, ["state_abbr", "place_count"], "tied").withColumn(
        "state_rank", (zeroifnull(F.sum("tied").over(preceding_window)) + 1).cast("int")
    )
    ranks = join_lookup(
        ranks,
        count_rows(places, ["state_abbr"], "state_size"),
        "state_abbr",
        nulls_match=True,
    )
    return join_lookup(
        adoption, ranks, ["state_abbr", "place_count"], nulls_match=True
    ).select(
        "state_abbr",
        "technology",
        "place_count",
        (col("place_count") / col("state_size")).alias("adoption_share"),
        "contact_count",
        "state_rank",
    )


def find_bundles(
    techstacks: DataFrame,
    min_support: float = 0.005,
    min_count: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of `technologies` that places use together, with their `place_count` and `lift`."""
    tech_usage = place_technologies(techstacks)
    bundles = frequent_itemsets(
        tech_usage, "place_id", "technology", min_support, min_count, max_size
    )
    return bundles.toDF("technologies", "place_count", "lift")
