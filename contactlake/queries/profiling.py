"""Queries that profile the raw tables. Missing-value markers count as null, but nothing is trimmed or deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from contactlake.functions.text import email_domain
from contactlake.operators import profiling, sketches
from contactlake.operators.cleaning import nullify_missing_markers
from contactlake.operators.distributions import density_curve, histogram
from contactlake.operators.grouping import distinct_values, value_counts
from contactlake.operators.joins import merge_left
from contactlake.operators.ordering import preview, sample_keys
from contactlake.plans.cleaning import read_cleaned
from contactlake.plans.exploration import POPULATION_COLUMN
from contactlake.plans.places import normalize_state
from contactlake.schemas import CORE_TABLES
from contactlake.sources.tables import Tables, read_table, read_tables


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every column of the contact, place and technology tables."""
    return profiling.describe_all(_read_core_tables(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each base table."""
    return profiling.table_counts(read_tables(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's shape and each column's position, type and non-null count."""
    return profiling.per_table(
        _read_core_tables(spark, data_dir), profiling.column_info
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column that has any."""
    return profiling.per_table(
        _read_core_tables(spark, data_dir), profiling.missing_report
    )


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each job title."""
    return value_counts(_read_raw_table(spark, data_dir, "contacts"), "title")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent job titles and the ten most frequent place names."""
    titles = profiling.top_values(
        _read_raw_table(spark, data_dir, "contacts").select("title")
    )
    return titles.unionByName(
        profiling.top_values(
            _read_raw_table(spark, data_dir, "entities").select("display_name")
        )
    )


def top_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent email domains."""
    domains = _read_raw_table(spark, data_dir, "contacts").select(
        email_domain("emails").alias("email_domain")
    )
    return (
        profiling.top_values(domains)
        .drop("column_name")
        .toDF("domain_rank", "email_domain", "row_count")
    )


def distinct_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct technology names, including spelling variants."""
    return distinct_values(_read_raw_table(spark, data_dir, "techstacks"), "name")


def population_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places in 30 equal-width population bins."""
    return histogram(_read_raw_table(spark, data_dir, "entities"), POPULATION_COLUMN)


def population_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed density curve to overlay on the population histogram."""
    return density_curve(
        _read_raw_table(spark, data_dir, "entities"), POPULATION_COLUMN
    ).withColumnRenamed("x", "population")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five technology rows in file order."""
    return preview(_read_raw_table(spark, data_dir, "techstacks"), 5, ["row_no"])


def sample_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, uniform sample of five distinct places for spot checks."""
    return sample_keys(_read_raw_table(spark, data_dir, "entities"), "place_id")


def merge_contacts_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exploratory left join of contacts to places on `place_id`."""
    return merge_left(
        _read_raw_table(spark, data_dir, "contacts"),
        _read_raw_table(spark, data_dir, "entities"),
        "place_id",
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return profiling.per_table(
        _read_core_tables(spark, data_dir), sketches.approx_distinct
    )


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population quartiles and 99th percentile per state, using the cleaned places."""
    entities = normalize_state(read_cleaned(spark, data_dir, "entities"))
    return sketches.approx_quantiles(
        entities, ["state_abbr"], POPULATION_COLUMN, [25, 50, 75, 99]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the places, titles and email domains that each account for at least 0.5% of contacts."""
    contacts = _read_raw_table(spark, data_dir, "contacts")
    return sketches.approx_frequent(
        contacts.select(
            "place_id", "title", email_domain("emails").alias("email_domain")
        )
    )


def _read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return nullify_missing_markers(read_table(spark, data_dir, table_name))


def _read_core_tables(spark: SparkSession, data_dir: str) -> Tables:
    return {
        name: _read_raw_table(spark, data_dir, name).drop("row_no")
        for name in CORE_TABLES
    }
