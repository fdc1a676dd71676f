"""Exact deduplication using skew-safe salted aggregation and only built-in DataFrame functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    floor,
    lit,
    max_by,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    translate,
)

from contactlake.llm.frames import unpack_rows, materialize_lookup, pack_row
from contactlake.operators.joins import join_lookup


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)


def mark_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
    partitions_per_salt: int = 8,
) -> DataFrame:
    """Return one row per document with `doc_id`, its duplicate group's `keep_id`, `group_size`, `kept` and `digest`.

    Duplicates are aggregated in three stages. Each compares the full normalized text, so a digest collision never
    merges different texts. First, each task aggregates its own partition. Next, every `partitions_per_salt`
    consecutive partitions share a salt and are merged, which bounds the member list regardless of group size.
    Finally, only the top-ranked document of each salt enters the global stage.

    The largest `doc_id` is kept, and null ids rank lowest. Null text is treated as empty, and long texts are not
    truncated. Identical rows are all counted and returned, with exactly one row per group marked `kept`. Columns
    other than `doc_id` and `text` are ignored, and empty input produces an empty result.
    """
    normalized = docs.select(
        "doc_id", normalize(coalesce("text", lit(""))).alias("content")
    )
    keyed = normalized.withColumns(
        {
            "digest": digest(col("content")),
            "salt": floor(spark_partition_id() / partitions_per_salt),
        }
    )
    # Map-side partial aggregation is the first stage. Both uses below need the full aggregate, so they share a shuffle.
    salted = (
        keyed.groupBy("digest", "salt", "content")
        .agg(sort_array(collect_list(struct("doc_id")), asc=False).alias("members"))
        .withColumn("winner", col("members")[0]["doc_id"])
    )
    rank_window = Window.partitionBy("digest", "content").orderBy(
        desc_nulls_last("winner"), "salt"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    join_keys = ["digest", "salt", "winner"]
    group_stats = salted.select(
        *join_keys,
        F.max("winner").over(group_window).alias("keep_id"),
        F.sum(size("members")).over(group_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("wins"),
    )
    joined = join_lookup(
        salted.drop("content"), group_stats, join_keys, nulls_match=True
    )
    return joined.select("*", posexplode("members").alias("place", "member")).select(
        "member.doc_id",
        "keep_id",
        "group_size",
        (col("wins") & (col("place") == 0)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = ascii_lower
) -> DataFrame:
    """Return the row that `mark_exact_duplicates` keeps for each group, with its columns unchanged.

    Ties on the largest id are broken by keeping the row whose text sorts last.
    """
    join_keys = ["doc_id", "digest"]
    duplicates = mark_exact_duplicates(docs, normalize).filter("group_size > 1")
    keep_flags = materialize_lookup(
        duplicates.groupBy(*join_keys).agg(bool_or("kept").alias("kept")), "copies"
    )
    packed = docs.select(
        pack_row(docs),
        "doc_id",
        sha256(normalize(coalesce("text", lit("")))).alias("digest"),
    )
    flagged = join_lookup(packed, keep_flags, join_keys, "left", nulls_match=True)
    deduplicated = (
        flagged.filter("kept")
        .groupBy(*join_keys)
        .agg(max_by("row", struct("row.text")).alias("row"))
    )
    return unpack_rows(
        flagged.filter("kept IS NULL").select("row").union(deduplicated.select("row")),
        {},
    )
