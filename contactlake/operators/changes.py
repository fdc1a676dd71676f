"""Change data capture (CDC): apply keyed upserts and deletes to a table using joins and aggregations.

For each affected key, a patch holds either the rows that replace all of the key's rows or a tombstone. Every row has
a version, and across patches the highest version of a key wins, so the result is independent of arrival order.
A version is the source change timestamp, then the position in the source log. It never depends on processing time.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, struct, unix_micros
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from contactlake.operators.joins import join_lookup
from contactlake.operators.ordering import top_per_group

# A semi or anti join against a table of keys, such as `joins.select_by_key`.
type Selector = Callable[[DataFrame, DataFrame, str], DataFrame]

# In a patch, one row per key is flagged to delete the key's existing rows; any row may also be flagged for insertion.
CLEARS, ADDS = "_clears", "_adds"
VERSION_COLUMN = "_version"
_VERSION_FIELDS = ("changed_micros", "change_id", "patch")
_MAX_CHANGED_MICROS = (1 << 63) - 1


class Replacement(NamedTuple):
    """A set of distinct keys and the complete set of replacement rows for them."""

    keys: DataFrame
    rows: DataFrame


def get_latest_changes(feed: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, ordered by `changed_at`, then `change_id`."""
    return top_per_group(
        feed, key_columns, [desc("changed_at"), desc("change_id")], 1, "_rank"
    ).drop("_rank")


def build_patch_schema(table_schema: StructType) -> StructType:
    """Return the table schema extended with the patch flag and version columns."""
    version_type = StructType(
        [StructField(name, LongType()) for name in _VERSION_FIELDS]
    )
    flag_fields = [StructField(flag, BooleanType()) for flag in (CLEARS, ADDS)]
    return StructType(
        [*table_schema.fields, *flag_fields, StructField(VERSION_COLUMN, version_type)]
    )


def build_patch_from_feed(
    feed: DataFrame, key_columns: Sequence[str], schema: StructType, patch_number: int
) -> DataFrame:
    """Build a patch from a batch of changes. Table columns missing from the feed are set to null.

    If two patches contain the same change, the earlier patch wins, so replaying a batch is idempotent.
    """
    columns = [
        (
            col(field.name)
            if field.name in feed.columns
            else lit(None).cast(field.dataType)
        ).alias(field.name)
        for field in schema
    ]
    return get_latest_changes(feed, key_columns).select(
        *columns,
        lit(True).alias(CLEARS),
        (col("op") != "delete").alias(ADDS),
        _version(unix_micros("changed_at"), col("change_id"), lit(-patch_number)).alias(
            VERSION_COLUMN
        ),
    )


def build_patch_from_rows(
    keys: DataFrame, rows: DataFrame, patch_number: int, as_of: datetime | None
) -> DataFrame:
    """Build a patch that deletes `keys` and inserts `rows`. It supersedes changes up to `as_of`, or all if None."""
    tombstones = keys.withColumn(CLEARS, lit(True))
    inserts = rows.withColumn(ADDS, lit(True))
    changed_micros = (
        lit(_MAX_CHANGED_MICROS) if as_of is None else unix_micros(lit(as_of))
    )
    version = _version(changed_micros, lit(_MAX_CHANGED_MICROS), lit(patch_number))
    return inserts.unionByName(tombstones, allowMissingColumns=True).withColumn(
        VERSION_COLUMN, version
    )


def get_key_versions(patches: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest version of each key as a tombstone-only patch."""
    return (
        patches.filter(CLEARS)
        .groupBy(*key_columns, CLEARS)
        .agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
    )


def keep_latest_versions(
    patches: DataFrame, key_columns: Sequence[str], selector: Selector
) -> DataFrame:
    """Compact several patches into one, keeping only the rows of each key's latest version."""
    return selector(
        patches, get_key_versions(patches, key_columns).drop(CLEARS), "semi"
    )


def filter_newer_than(
    patch: DataFrame, versions: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep the patch rows that are newer than their key's entry in `versions`, or whose key has no entry."""
    joined = join_lookup(
        patch,
        versions.select(*key_columns, col(VERSION_COLUMN).alias("_known")),
        key_columns,
        "left",
        nulls_match=True,
    )
    return joined.filter(
        col("_known").isNull() | (col(VERSION_COLUMN) > col("_known"))
    ).drop("_known")


def filter_by_patch_number(patches: DataFrame, patch_number: int) -> DataFrame:
    """Keep the rows that came from the given patch."""
    return patches.filter(
        col(VERSION_COLUMN)["patch"].isin(patch_number, -patch_number)
    )


def unpack_patch(patch: DataFrame, key_columns: Sequence[str]) -> Replacement:
    """Split a patch into the keys to delete and the rows to insert."""
    return Replacement(
        patch.filter(CLEARS).select(*key_columns),
        patch.filter(ADDS).drop(CLEARS, ADDS, VERSION_COLUMN),
    )


def apply_patch(
    table: DataFrame, deleted_keys: DataFrame, new_rows: DataFrame, selector: Selector
) -> DataFrame:
    """Remove the rows matching `deleted_keys` and append `new_rows`. Key comparison is null-safe."""
    return selector(table, deleted_keys, "anti").unionByName(new_rows)


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs with `in_before` and `in_after` flags. Comparison is null-safe."""
    combined = before.withColumn("_after", lit(False)).unionByName(
        after.withColumn("_after", lit(True))
    )
    return combined.groupBy(*before.columns).agg(
        bool_or(~col("_after")).alias("in_before"), bool_or("_after").alias("in_after")
    )


def _version(*parts: Column) -> Column:
    return struct(
        *(
            part.cast("bigint").alias(name)
            for name, part in zip(_VERSION_FIELDS, parts, strict=True)
        )
    )
