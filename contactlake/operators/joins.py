"""Join helpers that handle skewed keys."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from contactlake.functions.text import quoted

# Number of 64-bit words in each block of the row position bitmap.
_BLOCK_WORDS = 16


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join rows to a lookup table on identically named join keys; `how` is `inner`, `left`, `semi` or `anti`.

    No broadcast hint is set: Spark broadcasts a side if it is small enough. Otherwise adaptive query execution
    splits skewed partitions, but only if both sides come directly from a shuffle and nothing downstream reuses
    that shuffle. A side that was just grouped by the join key would silently disable this, so the join always uses
    null-safe equality, which gives it a separate partitioning. Two consecutive calls on the same key would share
    their partitioning, so combine lookup tables with plain joins first.
    """
    key_aliases = {
        key: f"_lookup_{index}"
        for index, key in enumerate([on] if isinstance(on, str) else on)
    }
    lookup = lookup.withColumnsRenamed(key_aliases)
    if not nulls_match:
        lookup = lookup.where(
            " AND ".join(f"{alias} IS NOT NULL" for alias in key_aliases.values())
        )
        if how in ("inner", "semi"):
            rows = rows.where(
                " AND ".join(f"{quoted(key)} IS NOT NULL" for key in key_aliases)
            )
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(lookup, expr(condition), how).drop(*key_aliases.values())


def select_by_key(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter rows with a null-safe `semi` or `anti` join on all columns of `keys`."""
    return join_lookup(rows, keys, keys.columns, how, nulls_match=True)


def select_by_position(scan: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter a Parquet scan like `select_by_key`, but shuffle only its key columns.

    The positions of matching rows are aggregated into a bitmap and broadcast to a second scan. The bitmap takes about
    one bit per row in the files, regardless of the keys; the caller must ensure it is small enough to broadcast.
    """
    position_columns = {
        "_file": xxhash64("_metadata.file_path"),
        "_row": col("_metadata.row_index"),
    }
    with_positions = scan.withColumns(position_columns)
    block_index = expr(f"_row DIV {64 * _BLOCK_WORDS}")
    word_index = expr(f"int((_row DIV 64) % {_BLOCK_WORDS})")
    bit_mask = expr("shiftleft(1L, int(_row % 64))")
    words = array(
        *(bit_or(when(word_index == index, bit_mask)) for index in range(_BLOCK_WORDS))
    )
    matches = select_by_key(
        with_positions.select(*position_columns, *keys.columns), keys, "semi"
    )
    bitmaps = matches.groupBy("_file", block_index.alias("_block")).agg(
        words.alias("_words")
    )
    joined = with_positions.withColumn("_block", block_index).join(
        broadcast(bitmaps), ["_file", "_block"], "left"
    )
    is_match = zeroifnull(col("_words")[word_index]).bitwiseAND(bit_mask) != 0
    return joined.where(is_match if how == "semi" else ~is_match).drop(
        *position_columns, "_block", "_words"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 1000
) -> DataFrame:
    """Run a salted many-to-many inner join for keys that may be skewed on both sides.

    On each side, a key's rows are hashed into blocks of about `tile_rows`, and each pair of blocks is joined
    separately. This splits a hot key into tiles of bounded size without losing matches. Both sides are read twice.

    Broadcasting is avoided because Spark estimates an exploded side to be as small as its source file.
    """

    def count_blocks(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / tile_rows).alias(output_column))

    block_counts = (
        count_blocks(left, "_left_blocks")
        .join(count_blocks(right, "_right_blocks").hint("merge"), key)
        .hint("merge")
    )

    def add_salts(df: DataFrame, salt: str, other_salt: str) -> DataFrame:
        salted = join_lookup(df, block_counts, key).withColumn(
            salt, pmod(xxhash64(*df.columns), f"{salt}_blocks")
        )
        replicated = salted.withColumn(
            other_salt, explode(sequence(lit(0), col(f"{other_salt}_blocks") - 1))
        )
        return replicated.drop("_left_blocks", "_right_blocks")

    salt_columns = ["_left", "_right"]
    return (
        add_salts(left, *salt_columns)
        .join(
            add_salts(right, *reversed(salt_columns)).hint("merge"),
            [key, *salt_columns],
        )
        .drop(*salt_columns)
    )


def flag_key_exists(
    rows: DataFrame, keys: DataFrame, flag_column: str, nulls_match: bool = False
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `keys`. Duplicate keys do not fan out rows."""
    joined = join_lookup(
        rows,
        keys.distinct().withColumn(flag_column, lit(True)),
        keys.columns,
        "left",
        nulls_match,
    )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def merge_left(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
    nulls_match: bool = True,
) -> DataFrame:
    """Left join with pandas-style semantics: null keys match by default, and overlapping columns get suffixes."""
    overlapping = (set(left.columns) & set(right.columns)) - {on}
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in overlapping})
        for df, suffix in zip((left, right), suffixes, strict=True)
    )
    return join_lookup(left, right, on, "left", nulls_match)
