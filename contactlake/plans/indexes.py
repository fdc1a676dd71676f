"""Inverted indexes on the search table, and index-based search execution.

Each index is a postings table that maps tokens to search rows. It is defined by the tokens indexed for a row and the
tokens queried for a search. An index only selects candidate rows, which are then filtered by the search predicate.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    when,
)

from contactlake.operators.grouping import count_rows, repartition_by_size
from contactlake.operators.joins import join_lookup, union_all
from contactlake.operators.postings import (
    POSTINGS_LAYOUT,
    to_postings,
    holders_of,
    postings_of,
    select_rarest_tokens,
)
from contactlake.operators.pruning import near_keys
from contactlake.plans.search_table import ROW_KEY, SEARCH_TABLE, read_search_table
from contactlake.plans.searches import (
    POPULATION_COLUMN,
    tenant_tokens,
    held_trigrams,
    search_predicate,
    scan_matches,
    get_required_columns,
    wanted_trigrams,
)
from contactlake.session import run_concurrently
from contactlake.sources.scratch import materialize
from contactlake.sources.warehouse import Snapshot, Transaction

TEXT_INDEX = f"{SEARCH_TABLE}_lexemes"
SUBSTRING_INDEX = f"{SEARCH_TABLE}_trigrams"
PLACE_INDEX = f"{SEARCH_TABLE}_places"

_POSTINGS_PER_TASK = 1_000_000


class IndexSpec(NamedTuple):
    """An index definition: the distinct tokens of a row (`held`) and the query tokens of a search (`wanted`).

    A matching row contains every query token if `needs_all` is set, and exactly one otherwise. `rarest` limits the
    lookup to that many of the least frequent query tokens, because common tokens are expensive and not selective.
    """

    held: Callable[[], Column]
    wanted: Callable[[], Column]
    needs_all: bool = True
    rarest: int | None = None


def _population_bucket(population: Column) -> Column:
    """Return the log2 bucket of a population. All values below 2 fall into bucket 0."""
    return floor(log2(least(greatest(population, lit(1.0)), lit(2.0**63))))


def _place_index_tokens() -> Column:
    bucket_tokens = array_repeat(
        _population_bucket(col(POPULATION_COLUMN)).cast("string"),
        col(POPULATION_COLUMN).isNotNull().cast("int"),
    )
    return concat(tenant_tokens(), bucket_tokens)


def _place_query_tokens() -> Column:
    end_bucket = when(col("comparison").startswith(">"), 63).otherwise(0)
    bucket_tokens = sequence(_population_bucket(col("threshold")), end_bucket).cast(
        "array<string>"
    )
    return when(col("tenant").isNotNull(), array("tenant")).when(
        col("number_field") == POPULATION_COLUMN, bucket_tokens
    )


# Order matters: a search uses the first stored index for which it has query tokens.
INDEXES = {
    TEXT_INDEX: IndexSpec(partial(col, "document"), partial(col, "lexemes")),
    SUBSTRING_INDEX: IndexSpec(held_trigrams, wanted_trigrams, rarest=3),
    PLACE_INDEX: IndexSpec(_place_index_tokens, _place_query_tokens, needs_all=False),
}


def build_postings(index: str, stored_rows: DataFrame) -> DataFrame:
    """Build the postings of the named index, with one row per (token, stored search row) pair."""
    return to_postings(stored_rows, ROW_KEY, INDEXES[index].held())


def write_indexes(transaction: Transaction, indexes: Iterable[str] = INDEXES) -> None:
    """Build and write the named indexes for the transaction's search table."""

    def write_index(index: str) -> None:
        transaction.replace(
            index,
            build_postings(index, transaction.read(SEARCH_TABLE)),
            POSTINGS_LAYOUT,
        )

    run_concurrently(
        transaction.spark, (partial(write_index, index) for index in indexes)
    )


def lexeme_statistics(postings: DataFrame) -> DataFrame:
    """Return the row count, distinct contact count and contact id range for each lexeme.

    Nearly every posting is a distinct (lexeme, contact) pair, so the input is repartitioned to bound the number of
    postings per task.
    """
    partition_columns = ["token", "contact_id"]
    repartitioned = repartition_by_size(
        postings.select(*partition_columns),
        partition_columns,
        postings.count(),
        _POSTINGS_PER_TASK,
    )
    return repartitioned.groupBy(col("token").alias("lexeme")).agg(
        count("*").alias("row_count"),
        count_distinct("contact_id").alias("contact_count"),
        F.min("contact_id").alias("first_contact_id"),
        F.max("contact_id").alias("last_contact_id"),
    )


def find_matches(
    snapshot: Snapshot, searches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each `search_id` with the `columns` of every stored search row that matches it.

    The search table is read at most twice, regardless of the number of searches: a pruned read of the pages that the
    indexes point to, and a full scan if any search cannot use a stored index.
    """
    rows = snapshot.read(SEARCH_TABLE)
    routed = _route_searches(snapshot, searches)
    results = [
        scan_matches(rows, routed.filter("index IS NULL").drop("index"), columns)
    ]
    if (hits := _probe_indexes(snapshot, routed)) is not None:
        # Full-text searches only get here through the text index, which is exact, so `document` need not be read.
        required_columns = get_required_columns(
            routed.filter("index IS NOT NULL"), [*ROW_KEY, *columns]
        )
        pruned_rows = snapshot.read(SEARCH_TABLE, near_keys(hits, "row_id")).select(
            *required_columns
        )
        candidates = join_lookup(hits, pruned_rows, ROW_KEY, nulls_match=True)
        matches = join_lookup(candidates, searches, "search_id").filter(
            search_predicate(candidates.columns)
        )
        results.append(matches.select("search_id", *columns))
    return union_all(results)


def find_candidate_rows(snapshot: Snapshot, searches: DataFrame) -> DataFrame:
    """Return the stored search rows that may match all of the searches, based only on the stored indexes."""
    routed = _route_searches(snapshot, searches).filter("index IS NOT NULL")
    if (hits := _probe_indexes(snapshot, routed)) is None:
        return read_search_table(snapshot)
    common_hits = materialize(
        count_rows(hits, ROW_KEY).filter(col("row_count") == routed.count()), "hits"
    )
    rows = snapshot.read(SEARCH_TABLE, near_keys(common_hits, "row_id"))
    return join_lookup(rows, common_hits, ROW_KEY, "semi", nulls_match=True).drop(
        "row_id"
    )


def _route_searches(snapshot: Snapshot, searches: DataFrame) -> DataFrame:
    """Add an `index` column naming the stored index to use for each search, or null if none applies."""
    cases = [
        when(size(spec.wanted()) > 0, name)
        for name, spec in INDEXES.items()
        if name in snapshot
    ]
    return searches.withColumn("index", coalesce(*cases, lit(None).cast("string")))


def _probe_indexes(snapshot: Snapshot, routed: DataFrame) -> DataFrame | None:
    """Return the materialized (`search_id`, row key) index hits, or None if no search uses an index."""

    def probe_index(name: str) -> DataFrame:
        index_searches = routed.filter(col("index") == name).select(
            "search_id", INDEXES[name].wanted().alias("tokens")
        )
        query_tokens = index_searches.select(
            "search_id",
            size("tokens").alias("needed"),
            explode("tokens").alias("token"),
        )
        if INDEXES[name].rarest:
            query_tokens = select_rarest_tokens(
                snapshot.read(name), query_tokens, INDEXES[name].rarest
            )
        lookup_fn = holders_of if INDEXES[name].needs_all else postings_of
        return lookup_fn(snapshot.read(name), query_tokens).select(
            "search_id", *ROW_KEY
        )

    if not any(name in snapshot for name in INDEXES):
        return None
    used_indexes = [
        name for [name] in routed.select("index").dropna().distinct().collect()
    ]
    hits_per_index = run_concurrently(
        snapshot.spark, (partial(probe_index, name) for name in used_indexes)
    )
    return materialize(union_all(hits_per_index), "hits") if used_indexes else None
