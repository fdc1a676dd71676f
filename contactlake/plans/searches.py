"""Represent saved searches as table rows and evaluate any number of them in one pass over the search table.

Column expressions validate and normalize each request into a search: a set of conditions, each null where it does
not apply. Identical searches are deduplicated. Requests are never turned into code or collected to the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_repeat,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    isnan,
    lit,
    lower,
    octet_length,
    struct,
    to_json,
    transform,
    when,
)

from contactlake.functions.lexemes import contains_all_lexemes, lexemes
from contactlake.functions.patterns import compile_term, matches_term, trigrams
from contactlake.functions.text import trim_whitespace
from contactlake.operators.joins import all_of, join_lookup
from contactlake.plans.search import ANY_TENANT
from contactlake.plans.search_table import LOWERCASE_COLUMNS
from contactlake.schemas import TENANTS
from contactlake.sources.scratch import materialize

POPULATION_COLUMN = "pop_estimate_2022"
CONTACT_TEXT_FIELDS = ("emails", "title")
TEXT_FIELDS = (*LOWERCASE_COLUMNS, *(tenant.id_column for tenant in TENANTS))
NUMERIC_FIELDS = ("contact_id", POPULATION_COLUMN, "lat", "long")

_BROADCAST_BYTES = 32 << 20


class SearchBatch(NamedTuple):
    """The distinct `searches`, and a mapping from each `request_id` to its `search_id` (null for invalid requests)."""

    searches: DataFrame
    requests: DataFrame

    def per_request(self, results: DataFrame) -> DataFrame:
        """Fan out per-search results to every request that maps to that search."""
        return join_lookup(results, self.requests, "search_id").select(
            "request_id", *results.drop("search_id").columns
        )


def compile_requests(requests: DataFrame) -> SearchBatch:
    """Validate requests and materialize their distinct searches, compiling terms and converting words to `lexemes`."""
    validated = _validate_requests(requests)
    distinct_searches = (
        validated.dropna(subset="search")
        .groupBy("search")
        .agg(F.min("request_id").alias("search_id"))
    )
    compiled_columns = {name: compile_term(col(name)) for name in ("term", "tech_term")}
    compiled_columns["lexemes"] = when(col("words").isNotNull(), lexemes("words"))
    searches = materialize(
        distinct_searches.select("*", "search.*").withColumns(compiled_columns),
        "searches",
    )
    request_mapping = join_lookup(
        validated, searches.select("search", "search_id"), "search", "left"
    )
    return SearchBatch(searches.drop("search", "words"), request_mapping.drop("search"))


def filter_contact_text_requests(requests: DataFrame) -> DataFrame:
    """Return the substring search requests on a contact's title or emails."""
    return requests.filter(
        (col("kind") == "contains") & col("field_name").isin(*CONTACT_TEXT_FIELDS)
    )


def scan_matches(
    rows: DataFrame, searches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each `search_id` with the `columns` of every matching row, in a single scan of the rows.

    Each search uses one required lexeme or trigram as its join key (`anchor`) and is evaluated only on rows that
    contain that token. A search without one is evaluated on all rows. Searches are broadcast if their measured size is
    at most `_BROADCAST_BYTES`; otherwise a shuffle join is used, and adaptive query execution handles skewed tokens.
    """
    join_key = when(col("lexemes").isNotNull(), get("lexemes", 0))
    join_key = join_key.otherwise(coalesce(get(wanted_trigrams(), 0), lit("")))
    keyed_searches = searches.withColumn("anchor", join_key).dropna(subset="anchor")
    size_bytes, lexeme_search_count, trigram_search_count = keyed_searches.agg(
        F.sum(octet_length(to_json(struct(*keyed_searches.columns)))),
        count("lexemes"),
        count_if(col("term").isNotNull() & (col("anchor") != "")),
    ).first()
    if size_bytes is None:
        rows = rows.limit(0)
    elif size_bytes <= _BROADCAST_BYTES:
        keyed_searches = broadcast(keyed_searches)
    row_tokens = (
        array_append(held_trigrams(), "") if trigram_search_count else array(lit(""))
    )
    if lexeme_search_count:
        row_tokens = array_union(row_tokens, "document")
    candidates = join_lookup(
        rows.withColumn("anchor", explode(row_tokens)), keyed_searches, "anchor"
    )
    return candidates.filter(search_predicate(rows.columns)).select(
        "search_id", *columns
    )


def search_predicate(columns: Sequence[str]) -> Column:
    """Build a predicate that tests a row against the search it is joined to, using only the available `columns`."""
    text_value = _resolve_field_value(columns, "text_field", TEXT_FIELDS)
    numeric_value = _resolve_field_value(columns, "number_field", NUMERIC_FIELDS)
    comparison = col("comparison")
    threshold = col("threshold")
    in_range = when(numeric_value == threshold, comparison.endswith("=")).otherwise(
        (numeric_value > threshold) == comparison.startswith(">")
    )
    conditions = {"term": matches_term(text_value, col("term")), "comparison": in_range}
    if "tech_names" in columns:
        conditions["tech_term"] = matches_term(col("tech_names"), col("tech_term"))
        conditions["tenant"] = array_contains(tenant_tokens(), col("tenant"))
    if "document" in columns:
        conditions["lexemes"] = contains_all_lexemes("document", col("lexemes"))
    return all_of(
        col(argument).isNull() | condition for argument, condition in conditions.items()
    )


def get_required_columns(searches: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return `columns` plus the columns other than `document` that `search_predicate` needs for these searches."""
    text_fields, numeric_fields, place_condition_count = searches.agg(
        collect_set("text_field"),
        collect_set("number_field"),
        count("tech_term") + count("tenant"),
    ).first()
    required = {*columns, *text_fields, *numeric_fields}
    if place_condition_count or "tech_names" in required:
        required |= {"tech_names", *(tenant.id_column for tenant in TENANTS)}
    return sorted(required)


def held_trigrams() -> Column:
    """Return the distinct trigrams of a row's emails and title."""
    return trigrams(concat_ws(" ", *CONTACT_TEXT_FIELDS))


def wanted_trigrams() -> Column:
    """Return the trigrams that a row's `held_trigrams` must include to match a search; null or empty if none."""
    query_trigrams = array_distinct(flatten(transform("term.runs", trigrams)))
    return when(col("text_field").isin(*CONTACT_TEXT_FIELDS), query_trigrams)


def tenant_tokens() -> Column:
    """Return the names of the tenants for which a row has an external id, plus `ANY_TENANT` if it has any."""
    external_ids = {tenant.name: col(tenant.id_column) for tenant in TENANTS}
    external_ids[ANY_TENANT] = coalesce(*external_ids.values())
    return concat(
        *(
            array_repeat(lit(name), external_id.isNotNull().cast("int"))
            for name, external_id in external_ids.items()
        )
    )


def _validate_requests(requests: DataFrame) -> DataFrame:
    """Return each `request_id` with a `search` struct of the arguments its kind uses, or null if it is invalid."""

    def when_kind(value: Column, *kinds: str) -> Column:
        return when(col("kind").isin(*kinds), value)

    term, tech_term, field = map(col, ("term", "tech_term", "field_name"))
    has_valid_bound = (
        col("comparison").isin(">", ">=", "<", "<=")
        & col("threshold").isNotNull()
        & ~isnan("threshold")
    )
    is_valid = coalesce(
        when_kind(field.isin(*TEXT_FIELDS) & term.isNotNull(), "contains"),
        when_kind(field.isin(*NUMERIC_FIELDS) & has_valid_bound, "range"),
        when_kind(term.isNotNull() & tech_term.isNotNull() & has_valid_bound, "filter"),
        when_kind(term.isin(ANY_TENANT, *(tenant.name for tenant in TENANTS)), "crm"),
        when_kind(term.isNotNull(), "text"),
        lit(False),
    )
    search = struct(
        when_kind(field, "contains")
        .when(col("kind") == "filter", "emails")
        .alias("text_field"),
        when_kind(term, "contains", "filter").alias("term"),
        when_kind(tech_term, "filter").alias("tech_term"),
        when_kind(field, "range")
        .when(col("kind") == "filter", POPULATION_COLUMN)
        .alias("number_field"),
        when_kind(col("comparison"), "range", "filter").alias("comparison"),
        when_kind(col("threshold"), "range", "filter").alias("threshold"),
        when_kind(term, "crm").alias("tenant"),
        when_kind(term, "text").alias("words"),
    )
    normalized = requests.withColumns(
        {name: lower(trim_whitespace(name)) for name in ("term", "tech_term")}
    )
    return normalized.select("request_id", when(is_valid, search).alias("search"))


def _resolve_field_value(
    columns: Sequence[str], selector_column: str, fields: Sequence[str]
) -> Column:
    """Return the value of the field named in `selector_column`, lowercased if it is text."""
    values = {
        name: (
            lower(name) if name in TEXT_FIELDS[len(LOWERCASE_COLUMNS) :] else col(name)
        )
        for name in fields
    }
    cases = [
        when(col(selector_column) == name, value)
        for name, value in values.items()
        if name in columns
    ]
    return coalesce(*cases, lit(None))
