"""Contact history as a type 2 slowly changing dimension (SCD2)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, struct, when, zeroifnull

from contactlake.operators.changes import get_latest_changes
from contactlake.operators.joins import join_lookup
from contactlake.operators.ordering import (
    aggregate_preceding,
    assign_range_blocks,
    top_per_group,
)
from contactlake.sources.scratch import materialize

HISTORY_TABLE = "contact_history"
TRACKED_COLUMNS = ("place_id", "title", "emails")


def build_contact_history(contacts: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return one row per contact version: a maximal period in which the id exists with the same `TRACKED_COLUMNS` values.

    `valid_from` is null for the initial state from `contacts`. `valid_to` is exclusive and null for the current version.
    Only changed ids are sorted, in range blocks, so an id with a very long history does not cause a straggler task.
    """
    state = struct(*TRACKED_COLUMNS)
    deduplicated_contacts = top_per_group(
        contacts, ["id"], [asc_nulls_last(name) for name in TRACKED_COLUMNS], 1
    )
    initial_states = materialize(
        deduplicated_contacts.select("id", state.alias("state")), "starts"
    )
    changes = get_latest_changes(change_feed, ["id", "changed_at"]).select(
        "id",
        col("changed_at").alias("valid_from"),
        when(col("op") != "delete", state).alias("state"),
    )
    changed, unchanged = (
        join_lookup(initial_states, change_feed.select("id").distinct(), "id", how)
        for how in ("semi", "anti")
    )
    versions = _build_validity_periods(
        changes.unionByName(changed, allowMissingColumns=True)
    )
    history = versions.unionByName(unchanged, allowMissingColumns=True)
    version_no = (zeroifnull("earlier") + 1).cast("int")
    return history.select(
        "id", version_no.alias("version_no"), "state.*", "valid_from", "valid_to"
    )


def _build_validity_periods(events: DataFrame) -> DataFrame:
    """Return the non-delete events that change the state, with `valid_to` and the count of `earlier` versions."""
    aggregate_over_time = partial(
        aggregate_preceding, group=["id"], order=["valid_from"]
    )
    blocks = assign_range_blocks(events, ["id", "valid_from"])
    with_previous = aggregate_over_time(
        blocks, aggregates={"previous": ("max", struct("valid_from", "state"))}
    )
    transitions = materialize(
        with_previous.filter("NOT state <=> previous.state").drop("previous"), "turns"
    )
    with_valid_to = aggregate_over_time(
        transitions, aggregates={"valid_to": ("min", col("valid_from"))}, reverse=True
    )
    return aggregate_over_time(
        with_valid_to.filter("state IS NOT NULL"),
        aggregates={"earlier": ("sum", lit(1))},
    )
