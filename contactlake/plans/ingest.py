"""Ingest a delivery of CSV files into typed, cleaned tables."""

import random
import string
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, lit, posexplode
from pyspark.sql.types import StructType

from contactlake.operators.cleaning import (
    cast_string_columns,
    infer_types,
    nullify_missing_markers,
)
from contactlake.operators.ordering import sample_keys
from contactlake.plans.cleaning import clean_table, clean_values
from contactlake.schemas import (
    BASE_TABLES,
    CONTACTS,
    RAW_SCHEMAS,
    TENANTS,
    Tenant,
    drop_schema_fields,
)
from contactlake.session import run_concurrently
from contactlake.sources import files
from contactlake.sources.csv_export import read_csv, write_csv
from contactlake.sources.csv_records import FILE_KEY
from contactlake.sources.delivery import Delivery
from contactlake.sources.tables import Tables


class IdFormat(NamedTuple):
    """The format of a CRM system's record ids."""

    prefix: str
    alphabet: str
    length: int


# CRM id formats, keyed by id column name.
ID_FORMATS = {
    "sfdc_id": IdFormat("00", string.ascii_uppercase + string.digits, 10),
    "hubspot_id": IdFormat("", string.ascii_letters + string.digits, 8),
}


def get_delivery_schema(dataset: str) -> StructType:
    """Return the expected schema of a dataset's files, without the ids and row numbers generated during ingestion."""
    return drop_schema_fields(RAW_SCHEMAS[dataset], "id", "row_no")


def read_typed(
    delivery: Delivery, dataset: str, row_number_column: str | None = None
) -> DataFrame:
    """Read a dataset and cast it to its declared schema.

    Text is left as delivered, codes remain strings, and malformed numbers become null.
    """
    schema = get_delivery_schema(dataset)
    return cast_string_columns(
        delivery.read(dataset, schema.names, row_number_column), schema
    )


def read_inferred(delivery: Delivery, dataset: str) -> DataFrame:
    """Read every column in a dataset's files, inferring types from the values instead of using a declared schema."""
    untyped = nullify_missing_markers(delivery.read(dataset, delivery.columns(dataset)))
    return cast_string_columns(untyped)


def ingest(delivery: Delivery, dataset: str) -> DataFrame:
    """Read, cast and clean a dataset. Return an empty table if none of its files is readable.

    Technologies are assigned a `row_no`. Contacts delivered without ids are numbered in file order, which makes
    every record distinct, so they are not deduplicated.
    """
    if dataset != "contacts":
        return clean_table(
            read_typed(delivery, dataset, "row_no" if dataset == "techstacks" else None)
        )
    if "id" in delivery.columns(dataset):
        return clean_table(
            cast_string_columns(delivery.read(dataset, CONTACTS.names), CONTACTS)
        )
    return clean_values(read_typed(delivery, dataset, "id"))


def ingest_all(delivery: Delivery) -> Tables:
    """Ingest the five base tables of a delivery concurrently."""
    tables = run_concurrently(
        delivery.spark, (partial(ingest, delivery, dataset) for dataset in BASE_TABLES)
    )
    return dict(zip(BASE_TABLES, tables, strict=True))


def infer_file_types(delivery: Delivery) -> DataFrame:
    """Infer the type of each column in each readable file from all its values, to compare with the declared type."""
    columns = delivery.report().select(
        *FILE_KEY, posexplode("column_names").alias("index", "column_name")
    )
    return (
        columns.select(*FILE_KEY, "column_name", (col("index") + 1).alias("ordinal"))
        .join(
            infer_types(delivery.cells(), [*FILE_KEY, "ordinal"], "value"),
            [*FILE_KEY, "ordinal"],
            "left",
        )
        .fillna({"non_null": 0, "inferred_type": "string"})
        .select(*FILE_KEY, "column_name", "ordinal", "non_null", "inferred_type")
    )


def seed_mapping(
    entities: DataFrame, tenant: Tenant, size: int = 5, seed: int = 0
) -> DataFrame:
    """Generate a seed mapping of `size` sampled places to distinct placeholder ids in the tenant's format."""
    tenant_seed = f"{seed}:{tenant.name}"
    prefix, alphabet, length = ID_FORMATS[tenant.id_column]
    rng, ids = random.Random(tenant_seed), set()
    while len(ids) < size:
        ids.add(prefix + "".join(rng.choices(alphabet, k=length)))
    external_id = element_at(lit(sorted(ids)), col("draw"))
    return sample_keys(entities, "place_id", size, tenant_seed).select(
        external_id.alias(tenant.id_column), "place_id"
    )


def seed_empty_mappings(
    tables: Tables, folder: str, seed: int = 0, tenants: Sequence[Tenant] = TENANTS
) -> Tables:
    """Return seed mappings for only those tenants whose mapping table is empty.

    Each mapping is saved as CSV in `<folder>/<table>`. Mappings from an earlier run are reused to keep ids stable.
    """
    spark = tables["entities"].sparkSession
    seeded = {}
    for tenant in tenants:
        if tables[tenant.table].isEmpty():
            path = f"{folder}/{tenant.table}"
            schema = RAW_SCHEMAS[tenant.table]
            if not files.exists(spark, path) or read_csv(spark, path, schema).isEmpty():
                write_csv(
                    seed_mapping(tables["entities"], tenant, seed=seed),
                    path,
                    mode="append",
                )
            seeded[tenant.table] = read_csv(spark, path, schema)
    return seeded
