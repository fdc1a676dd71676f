"""Filters over the search table. Each returns the matching rows, including duplicates; nulls never match."""

import math
from collections.abc import Mapping, Sequence
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract_all,
)

from contactlake.functions.geo import EARTH_RADIUS_KM, distance_km, is_valid_coordinate
from contactlake.functions.lexemes import contains_all_lexemes, tokenize_query
from contactlake.operators import predicates
from contactlake.operators.grouping import fill_missing_counts
from contactlake.operators.joins import any_of
from contactlake.plans.search_table import LOWERCASE_COLUMNS
from contactlake.schemas import TENANTS, Tenant

ANY_TENANT = "all"


def field_contains(df: DataFrame, field: str, term: str) -> Column:
    """Build a case-insensitive substring predicate on a text column of the search table."""
    return predicates.contains(df, field, term, is_lowered=field in LOWERCASE_COLUMNS)


def matches_profile(
    df: DataFrame, email: str, technology: str, comparison: str, population: Real
) -> Column:
    """Build a predicate that requires the email term, the technology term and the population comparison to match."""
    return (
        field_contains(df, "emails", email)
        & field_contains(df, "tech_names", technology)
        & predicates.range_predicate(df, "pop_estimate_2022", comparison, population)
    )


def in_crm(tenant: str, tenants: Sequence[Tenant] = TENANTS) -> Column:
    """Build a predicate for rows that have an external id for the named tenant, or for any tenant if it is `all`."""
    name = (tenant or "").strip().lower()
    selected_tenants = [
        candidate for candidate in tenants if name in (candidate.name, ANY_TENANT)
    ]
    if not selected_tenants:
        raise ValueError(f"unknown tenant {tenant!r}")
    return any_of(col(selected.id_column).isNotNull() for selected in selected_tenants)


def search_field(df: DataFrame, field: str, term: str) -> DataFrame:
    """Return rows whose text column contains the term. `%` and `_` are wildcards unless escaped with a backslash."""
    return df.filter(field_contains(df, field, term))


def search_title(df: DataFrame, term: str) -> DataFrame:
    """Return rows whose job title contains the term."""
    return search_field(df, "title", term)


def search_emails(df: DataFrame, term: str) -> DataFrame:
    """Return rows whose `emails` column contains the term."""
    return search_field(df, "emails", term)


def filter_range(
    df: DataFrame, field: str, comparison: str, threshold: Real
) -> DataFrame:
    """Filter rows by comparing a numeric column with a threshold."""
    return df.filter(predicates.range_predicate(df, field, comparison, threshold))


def filter_compare(
    df: DataFrame, field: str, comparison: str, value: object = None
) -> DataFrame:
    """Filter rows with a general comparison operator, such as `=`, `IN`, `ILIKE` or `IS NULL`."""
    return df.filter(predicates.comparison_predicate(df, field, comparison, value))


def filter_contacts(
    df: DataFrame, email: str, technology: str, comparison: str, population: Real
) -> DataFrame:
    """Return contacts matching the email term whose place uses the technology and meets the population threshold."""
    return df.filter(matches_profile(df, email, technology, comparison, population))


def filter_mapped_to_tenant(
    df: DataFrame, tenant: str, tenants: Sequence[Tenant] = TENANTS
) -> DataFrame:
    """Return contacts at places that are synced with the tenant's CRM."""
    return df.filter(in_crm(tenant, tenants))


def filter_mapped_to_any_tenant(
    df: DataFrame, tenants: Sequence[Tenant] = TENANTS
) -> DataFrame:
    """Return contacts at places that are synced with at least one CRM."""
    return filter_mapped_to_tenant(df, ANY_TENANT, tenants)


def search_text(df: DataFrame, query: str) -> DataFrame:
    """Return rows that contain every word of the query after stemming. Stop words are ignored."""
    query_lexemes = regexp_extract_all(
        lit(" ".join(tokenize_query(df.sparkSession, query))), lit("[^ ]+"), 0
    )
    return df.filter(contains_all_lexemes("document", query_lexemes))


def search_near(df: DataFrame, lat: float, long: float, radius_km: float) -> DataFrame:
    """Return rows whose place is within `radius_km` of a point, adding a `distance_km` column."""
    if not (abs(lat) <= 90 and abs(long) <= 180):
        raise ValueError(f"({lat}, {long}) is no position on Earth")
    # The latitude filter is implied by the radius, but unlike the distance filter it can be pushed down to the scan.
    lat_delta = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-6
    return (
        df.filter(
            is_valid_coordinate(col("lat"), col("long"))
            & col("lat").between(lat - lat_delta, lat + lat_delta)
        )
        .withColumn(
            "distance_km", distance_km(lit(lat), lit(long), col("lat"), col("long"))
        )
        .filter(col("distance_km") <= radius_km)
    )


def count_matches(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the matching rows and distinct contacts for each labeled condition in a single pass."""
    counts = (
        df.select(
            explode(predicates.matching_labels(conditions, "string")).alias("label"),
            "contact_id",
        )
        .groupBy("label")
        .agg(
            count("*").alias("matches"),
            count_distinct("contact_id").alias("contact_count"),
        )
    )
    return fill_missing_counts(counts, "label", conditions)
