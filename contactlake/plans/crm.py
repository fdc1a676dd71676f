"""CRM coverage reports, prospecting queries and contact exports for each tenant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    sort_array,
    when,
    zeroifnull,
)

from contactlake.functions.geo import is_valid_coordinate
from contactlake.functions.text import null_if_empty
from contactlake.operators.changes import compare_rows
from contactlake.operators.joins import join_lookup, union_all
from contactlake.operators.nearest import nearest_neighbours
from contactlake.operators.ordering import top_per_group
from contactlake.operators.predicates import contains
from contactlake.operators.similar_sets import find_most_similar
from contactlake.operators.sketches import distinct_sketch
from contactlake.plans.cleaning import union_mappings
from contactlake.plans.incremental import Update
from contactlake.plans.places import (
    deduplicate_places,
    with_contact_count,
    with_mapped_flag,
    normalize_state,
)
from contactlake.plans.search_table import SEARCH_TABLE
from contactlake.plans.technologies import place_technologies
from contactlake.schemas import TENANT_A, TENANT_B, TENANTS, Tenant
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import Tables
from contactlake.sources.warehouse import Warehouse

EXPORT_TABLE = "contacts"
CHANGES_TABLE = "contact_changes"
_LINK = ["external_id", "contact_id"]
_DETAILS = ["emails", "title", "display_name", "tech_names"]


def get_synced_places(tables: Tables, tenants: Sequence[Tenant] = TENANTS) -> DataFrame:
    """Return one row per tenant and known place in its CRM, with the place's `external_ids` and contact count."""
    external_ids = (
        _non_null_mappings(tables, tenants)
        .groupBy("tenant", "place_id")
        .agg(sort_array(collect_set("external_id")).alias("external_ids"))
    )
    places = with_contact_count(
        deduplicate_places(tables["entities"]), tables["contacts"]
    )
    return external_ids.join(places, "place_id").select(
        "tenant",
        "place_id",
        "display_name",
        "state_abbr",
        "pop_estimate_2022",
        "external_ids",
        "contact_count",
    )


def find_places_by_owner(
    tables: Tables, owner: str, tenants: Sequence[Tenant] = TENANTS
) -> DataFrame:
    """Return the places mapped to `crm_accounts` whose owner name contains `owner`, joining within each tenant."""
    accounts = tables["crm_accounts"].filter(
        contains(tables["crm_accounts"], "owner_name", owner)
    )
    mapped_accounts = join_lookup(
        accounts, _non_null_mappings(tables, tenants), ["tenant", "external_id"]
    )
    return join_lookup(
        mapped_accounts, deduplicate_places(tables["entities"]), "place_id"
    ).select(
        "tenant", "external_id", "owner_name", "place_id", "display_name", "state_abbr"
    )


def coverage_by_state(
    tables: Tables, first_tenant: Tenant = TENANT_A, second_tenant: Tenant = TENANT_B
) -> DataFrame:
    """Count each state's places covered by one, both or neither tenant, and sum the uncovered population."""
    places = with_mapped_flag(
        normalize_state(deduplicate_places(tables["entities"])),
        tables,
        first_tenant,
        "in_first",
    )
    in_first = col("in_first")
    in_second = col("in_second")
    is_uncovered = ~in_first & ~in_second
    return (
        with_mapped_flag(places, tables, second_tenant, "in_second")
        .groupBy("state_abbr")
        .agg(
            count("*").alias("place_count"),
            count_if(in_first & ~in_second).alias(f"only_{first_tenant.name}"),
            count_if(in_second & ~in_first).alias(f"only_{second_tenant.name}"),
            count_if(in_first & in_second).alias("both_tenants"),
            count_if(is_uncovered).alias("neither_tenant"),
            zeroifnull(F.sum(when(is_uncovered, col("pop_estimate_2022")))).alias(
                "uncovered_population"
            ),
        )
    )


def find_prospects(
    tables: Tables,
    title: str,
    technology: str,
    population_above: int,
    contacts_per_place: int = 3,
    tenants: Sequence[Tenant] = TENANTS,
) -> DataFrame:
    """Return each tenant's prospects at places outside its CRM that use `technology` and exceed `population_above`.

    Prospects are each place's most recently created contacts that have an email and whose title contains `title`.
    """
    contacts = tables["contacts"]
    techstacks = tables["techstacks"]
    places_with_technology = (
        techstacks.filter(contains(techstacks, "name", technology))
        .select("place_id")
        .distinct()
    )
    large_places = deduplicate_places(tables["entities"]).filter(
        col("pop_estimate_2022") > population_above
    )
    tenants_by_place = (
        _non_null_mappings(tables, tenants)
        .groupBy("place_id")
        .agg(collect_set("tenant").alias("holders"))
    )
    unmapped_tenants = array_except(
        lit([tenant.name for tenant in tenants]), coalesce("holders", array())
    )
    prospect_places = (
        large_places.join(places_with_technology, "place_id", "semi")
        .join(tenants_by_place, "place_id", "left")
        .select(explode(unmapped_tenants).alias("tenant"), "place_id", "display_name")
    )
    matching_contacts = contacts.filter(
        contains(contacts, "title", title) & (col("emails") != "")
    )
    candidates = matching_contacts.selectExpr(
        "place_id", "id AS contact_id", "emails", "title", "created_at"
    ).distinct()
    newest_first = [desc_nulls_last("created_at"), "contact_id", "emails", "title"]
    latest_contacts = top_per_group(
        candidates, ["place_id"], newest_first, contacts_per_place, "contact_rank"
    )
    return prospect_places.join(latest_contacts, "place_id").select(
        "tenant",
        "place_id",
        "contact_rank",
        "display_name",
        "contact_id",
        "emails",
        "title",
        "created_at",
    )


def find_nearest_accounts(tables: Tables, tenant: Tenant) -> DataFrame:
    """For each geocoded place outside the tenant's CRM, return the nearest place in the CRM and its distance."""
    geocoded_places = deduplicate_places(tables["entities"]).filter(
        is_valid_coordinate(col("lat"), col("long"))
    )
    places = with_mapped_flag(
        geocoded_places.select("place_id", "lat", "long"), tables, tenant
    )
    nearest = nearest_neighbours(
        places.filter("NOT is_mapped"), places.filter("is_mapped"), "place_id"
    )
    return nearest.withColumnRenamed("nearest", "nearest_place_id")


def find_similar_accounts(
    tables: Tables, tenant: Tenant, threshold: float = 0.5
) -> DataFrame:
    """For each place outside the tenant's CRM, return the place in the CRM with the most similar tech stack.

    Only matches with a Jaccard similarity of at least `threshold` are returned.
    """
    tech_stacks = (
        place_technologies(tables["techstacks"])
        .groupBy("place_id")
        .agg(sort_array(collect_list("technology")).alias("items"))
    )
    technology_sets = with_mapped_flag(
        tech_stacks, tables, tenant, "is_target"
    ).withColumnRenamed("place_id", "key")
    return find_most_similar(technology_sets, threshold).toDF(
        "place_id", "similar_place_id", "similarity"
    )


def estimate_reach(tables: Tables, tenants: Sequence[Tenant] = TENANTS) -> DataFrame:
    """Return the place count and approximate distinct mailbox count per tenant and technology.

    Mailboxes are sketched once per place and the sketches merged, avoiding a fan-out join of contacts to technologies.
    """
    mapped_places = (
        _non_null_mappings(tables, tenants).select("tenant", "place_id").distinct()
    )
    mailboxes = tables["contacts"].select(
        "place_id", lower(null_if_empty("emails")).alias("mailbox")
    )
    mapped_mailboxes = join_lookup(
        mailboxes, mapped_places.select("place_id"), "place_id", "semi"
    )
    sketches = mapped_mailboxes.groupBy("place_id").agg(
        distinct_sketch(col("mailbox")).alias("sketch")
    )
    return (
        join_lookup(
            place_technologies(tables["techstacks"]),
            mapped_places.join(sketches, "place_id", "left"),
            "place_id",
        )
        .groupBy("tenant", "technology")
        .agg(
            count("*").alias("place_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("mailbox_estimate"),
        )
    )


def export_contacts(rows: DataFrame, tenant: Tenant, folder: str) -> None:
    """Overwrite the export in `<folder>/<tenant>` with the tenant's search rows, omitting other tenants' ids."""
    _publish_export(_select_tenant_rows(rows, tenant), tenant, folder, EXPORT_TABLE)


def export_changes(update: Update, tenant: Tenant, folder: str) -> None:
    """Overwrite the changes table in `<folder>/<tenant>` with the diff of the tenant's export across an update.

    Changes are keyed by external id and contact id. `add` and `update` carry all post-update rows for the key, while
    `remove` carries only the key. Only contacts affected by the update are compared, and unchanged keys are omitted.
    """
    before, after = (
        _select_tenant_rows(
            snapshot.read_keys(
                SEARCH_TABLE, update.affected, col(tenant.id_column).isNotNull()
            ),
            tenant,
        )
        for snapshot in (update.before, update.after)
    )
    row_diff = materialize(compare_rows(before, after), "compared")
    sync_action = (
        when(~bool_or("in_before"), "add")
        .when(~bool_or("in_after"), "remove")
        .when(bool_or(col("in_before") != col("in_after")), "update")
    )
    changed_keys = (
        row_diff.groupBy(*_LINK)
        .agg(sync_action.alias("sync_action"))
        .dropna(subset="sync_action")
    )
    upserts = join_lookup(
        row_diff.filter("in_after").select(*_LINK, *_DETAILS),
        changed_keys,
        _LINK,
        nulls_match=True,
    )
    deletes = changed_keys.filter("sync_action = 'remove'")
    _publish_export(
        upserts.unionByName(deletes, allowMissingColumns=True),
        tenant,
        folder,
        CHANGES_TABLE,
    )


def read_exports(
    spark: SparkSession,
    folder: str,
    table: str = EXPORT_TABLE,
    tenants: Sequence[Tenant] = TENANTS,
) -> DataFrame:
    """Read and union the tenants' current export or changes tables, adding a `tenant` column."""
    return union_all(
        Warehouse(spark, f"{folder}/{tenant.name}")
        .read(table)
        .select(lit(tenant.name).alias("tenant"), "*")
        for tenant in tenants
    )


def _select_tenant_rows(rows: DataFrame, tenant: Tenant) -> DataFrame:
    tenant_rows = rows.filter(col(tenant.id_column).isNotNull()).withColumnRenamed(
        tenant.id_column, "external_id"
    )
    return tenant_rows.select(*_LINK, *_DETAILS).distinct()


def _publish_export(rows: DataFrame, tenant: Tenant, folder: str, table: str) -> None:
    with Warehouse(
        rows.sparkSession, f"{folder}/{tenant.name}"
    ).transaction() as transaction:
        transaction.replace(table, rows)


def _non_null_mappings(tables: Tables, tenants: Sequence[Tenant]) -> DataFrame:
    return union_mappings(tables, tenants).dropna()
