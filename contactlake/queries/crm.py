"""Queries on the tenants' CRM accounts and prospects."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from contactlake.plans import crm
from contactlake.plans.cleaning import read_cleaned_tables, read_cleaned_with_duplicates
from contactlake.plans.search import filter_mapped_to_any_tenant
from contactlake.plans.search_table import search_rows
from contactlake.schemas import MAPPING_TABLES, TENANT_A, TENANTS
from contactlake.session import run_concurrently
from contactlake.sources.scratch import materialize, scratch_path


def crm_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places in each tenant's CRM, including those without contacts."""
    return crm.get_synced_places(
        read_cleaned_tables(spark, data_dir, ["contacts", "entities", *MAPPING_TABLES])
    )


def entities_by_account_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places whose account owner's name contains `bob`."""
    tables = read_cleaned_tables(
        spark, data_dir, ["crm_accounts", "entities", *MAPPING_TABLES]
    )
    return crm.find_places_by_owner(tables, "bob")


def crm_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places in each state that are mapped to one tenant, both or neither."""
    return crm.coverage_by_state(
        read_cleaned_tables(spark, data_dir, ["entities", *MAPPING_TABLES])
    )


def crm_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per tenant, the three newest finance contacts at each unmapped place of over 10,000 people using Accela."""
    return crm.find_prospects(
        read_cleaned_tables(spark, data_dir), "finance", "accela", 10_000
    )


def export_tenant_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contacts of each tenant's own accounts and read the exports back."""
    mapped_df = materialize(
        filter_mapped_to_any_tenant(
            search_rows(read_cleaned_tables(spark, data_dir), analyzer=None)
        ),
        "mapped",
    )
    export_dir = scratch_path(spark, "exports")
    run_concurrently(
        spark,
        (
            partial(crm.export_contacts, mapped_df, tenant, export_dir)
            for tenant in TENANTS
        ),
    )
    return crm.read_exports(spark, export_dir)


def nearest_crm_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest tenant A account for each place that is not in its CRM."""
    return crm.find_nearest_accounts(
        read_cleaned_tables(spark, data_dir, ["entities", TENANT_A.table]), TENANT_A
    )


def similar_places_by_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match places that are not in tenant A's CRM to one of its accounts with a near-identical technology stack."""
    return crm.find_similar_accounts(
        read_cleaned_tables(spark, data_dir, ["techstacks", TENANT_A.table]), TENANT_A
    )


def approx_tenant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct mailboxes each tenant reaches, per technology in use."""
    table_names = ["contacts", "techstacks", *MAPPING_TABLES]
    return crm.estimate_reach(
        {
            name: read_cleaned_with_duplicates(spark, data_dir, name)
            for name in table_names
        }
    )
