"""Queries on places, their hierarchy and their technologies."""

from pyspark.sql import DataFrame, SparkSession

from contactlake.plans import places, technologies
from contactlake.plans.cleaning import read_cleaned, read_cleaned_tables
from contactlake.schemas import CORE_TABLES, TENANT_A


def place_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per place summarizing its contacts and technology stack."""
    return places.summarize_places(read_cleaned_tables(spark, data_dir, CORE_TABLES))


def contact_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly contact growth for each state."""
    return places.contact_growth(
        read_cleaned_tables(spark, data_dir, ["contacts", "entities"])
    )


def place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each place's top-level government and depth in the hierarchy, flagging cycles."""
    return places.resolve_hierarchy(read_cleaned(spark, data_dir, "entities"))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the places, contacts and tenant A accounts under each place, at any depth."""
    tables = read_cleaned_tables(
        spark, data_dir, ["contacts", "entities", TENANT_A.table]
    )
    return places.roll_up_hierarchy(tables, TENANT_A)


def technology_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technology's adoption and rank per state."""
    return technologies.adoption_by_state(
        read_cleaned_tables(spark, data_dir, CORE_TABLES)
    )


def technology_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four technologies that places use together."""
    return technologies.find_bundles(read_cleaned(spark, data_dir, "techstacks"))
