"""Find strings at edit distance 1 without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from contactlake.sources.scratch import materialize


def find_one_edit_pairs(
    df: DataFrame, group: Sequence[str], text_column: str
) -> DataFrame:
    """Return all row pairs within a group whose strings differ by one inserted, deleted or substituted code point.

    Strings must be non-empty and distinct within a group. Each pair is returned as structs `a` and `b`, ordered by
    `text_column`.

    Each string is hashed along with all its single-character deletion variants. Two strings differ by a substitution
    if they match after deleting the same position, and by an insertion if a variant of one equals the other. Barring
    hash collisions, every join match is a true pair, so the join cost scales with the output, not the group size.
    """
    keyed_df = materialize(
        df.withColumn("_key", monotonically_increasing_id()), "texts"
    )
    variant = when(col("_gap") == 0, col(text_column)).otherwise(
        overlay(text_column, lit(""), "_gap", 1)
    )
    shared_variants = (
        keyed_df.withColumn("_gap", explode(sequence(lit(0), length(text_column))))
        .select("_key", "_gap", xxhash64(*group, variant).alias("_hash"))
        .withColumn("_sharers", count("*").over(Window.partitionBy("_hash")))
        .filter("_sharers > 1")
    )
    variants = materialize(shared_variants.drop("_sharers"), "variants")
    other_variants = variants.withColumnRenamed("_key", "_other")
    substitutions = variants.join(other_variants, ["_hash", "_gap"]).filter(
        "_key < _other"
    )
    insertions = variants.filter("_gap > 0").join(
        other_variants.filter("_gap = 0"), "_hash"
    )
    key_pairs = (
        substitutions.select("_key", "_other")
        .union(insertions.select("_key", "_other"))
        .distinct()
    )

    row_structs = keyed_df.select(
        "_key",
        struct(text_column, *(name for name in df.columns if name != text_column)),
    )
    candidate_pairs = key_pairs.join(row_structs.toDF("_key", "one"), "_key").join(
        row_structs.toDF("_other", "other"), "_other"
    )
    is_match = levenshtein(col("one")[text_column], col("other")[text_column], 1) == 1
    for name in group:
        is_match &= col("one")[name].eqNullSafe(col("other")[name])
    return candidate_pairs.filter(is_match).select(
        least("one", "other").alias("a"), greatest("one", "other").alias("b")
    )
