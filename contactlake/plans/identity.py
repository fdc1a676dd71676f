"""Rule-based identity resolution for contacts."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from contactlake.functions.text import null_if_empty
from contactlake.operators.components import connected_components
from contactlake.operators.grouping import count_rows
from contactlake.operators.joins import join_lookup
from contactlake.operators.typos import find_one_edit_pairs
from contactlake.sources.scratch import materialize

_MERGED_FIELDS = (
    "place_id",
    "first_name",
    "last_name",
    "emails",
    "phone",
    "title",
    "department",
)
_IDENTIFYING_FIELDS = ("first_name", "last_name", "emails")


def merge_duplicates(contacts: DataFrame) -> DataFrame:
    """Merge contacts into one golden record per place, emails and last name, listing the source ids in `member_ids`.

    Rows missing any part of that key are merged by id only. Each field takes its latest non-empty value.
    """
    emails = lower("emails")
    last_name = lower("last_name")
    has_full_key = coalesce(
        col("place_id").isNotNull() & (emails != "") & (last_name != ""), lit(False)
    )
    match_key = [
        *(when(has_full_key, part) for part in (col("place_id"), emails, last_name)),
        when(~has_full_key, col("id")),
    ]
    merged = contacts.groupBy(
        *(part.alias(f"key_{index}") for index, part in enumerate(match_key))
    ).agg(
        F.min("id").alias("id"),
        sort_array(collect_set("id")).alias("member_ids"),
        *map(_latest_value, _MERGED_FIELDS),
    )
    return merged.select("id", "member_ids", *_MERGED_FIELDS)


def find_name_typos(contacts: DataFrame) -> DataFrame:
    """Return all pairs of lowercased full names within a place at edit distance 1, with the lowest id for each name."""
    names = (
        contacts.filter("place_id IS NOT NULL AND first_name != '' AND last_name != ''")
        .groupBy(
            "place_id", lower(concat_ws(" ", "first_name", "last_name")).alias("name")
        )
        .agg(F.min("id").alias("id"))
    )
    pairs = find_one_edit_pairs(names, ["place_id"], "name").select(
        "a.place_id", "a.name", "b.name", "a.id", "b.id"
    )
    return pairs.toDF("place_id", "name_a", "name_b", "id_a", "id_b")


def cluster_identities(contacts: DataFrame) -> DataFrame:
    """Return each id with the lowest id in its cluster (`person_id`) and the `cluster_size`.

    Ids are linked when their rows share a place and match on two of first name, last name and emails. Clusters are the
    connected components of that graph. Matching ids are linked to the lowest id among them rather than pairwise.
    """
    normalized_fields = [
        lower(null_if_empty(name)).alias(name) for name in _IDENTIFYING_FIELDS
    ]
    normalized_contacts = materialize(
        contacts.select("id", "place_id", *normalized_fields).distinct(), "people"
    )
    components = connected_components(_build_identity_edges(normalized_contacts)).toDF(
        "id", "person_id"
    )
    labelled_ids = (
        normalized_contacts.select("id").distinct().join(components, "id", "left")
    )
    clusters = labelled_ids.withColumn("person_id", coalesce("person_id", "id"))
    clusters_with_counts = join_lookup(
        clusters, count_rows(components, ["person_id"], "others"), "person_id", "left"
    )
    return clusters_with_counts.select(
        "id", "person_id", (zeroifnull("others") + 1).alias("cluster_size")
    )


def _build_identity_edges(contacts: DataFrame) -> DataFrame:
    """Build edges from each id to the lowest id that shares its place and a pair of identifying fields."""
    field_pairs = [
        struct(
            lit(pair_index).alias("kind"),
            col(field_a).alias("one"),
            col(field_b).alias("other"),
        )
        for pair_index, (field_a, field_b) in enumerate(
            combinations(_IDENTIFYING_FIELDS, 2)
        )
    ]
    match_key = ["place_id", "kind", "one", "other"]
    keyed_contacts = contacts.select(
        "id", "place_id", inline(array(*field_pairs))
    ).dropna()
    id_ranges = keyed_contacts.groupBy(*match_key).agg(
        F.min("id").alias("lowest"), F.max("id").alias("highest")
    )
    return join_lookup(
        keyed_contacts, id_ranges.filter("lowest < highest"), match_key
    ).select("id", "lowest")


def _latest_value(field: str) -> Column:
    """Aggregate to the non-empty value with the latest `created_at`, breaking ties by highest id, then lowest value."""
    created_micros = unix_micros("created_at")
    sort_key = struct(
        created_micros.isNull(),
        bitwise_not(created_micros),
        bitwise_not("id"),
        col(field).alias("value"),
    )
    return F.min(when(col(field).cast("string") != "", sort_key))["value"].alias(field)
