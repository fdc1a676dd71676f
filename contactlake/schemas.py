"""Input table schemas and CRM tenant definitions."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class Tenant:
    """A customer whose CRM identifies places by external ids, which `table` maps to place ids."""

    name: str
    table: str
    id_column: str


TENANT_A = Tenant("a", "customera", "sfdc_id")
TENANT_B = Tenant("b", "customerb", "hubspot_id")
TENANTS = (TENANT_A, TENANT_B)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_schema_fields(schema: StructType, *field_names: str) -> StructType:
    """Return a copy of the schema without the named fields."""
    return StructType([field for field in schema if field.name not in field_names])


CONTACTS = _build_schema(
    id=BIGINT,
    place_id=BIGINT,
    first_name=TEXT,
    last_name=TEXT,
    emails=TEXT,
    phone=TEXT,
    url=TEXT,
    title=TEXT,
    department=TEXT,
    created_at=TEXT,
)
ENTITIES = _build_schema(
    place_id=BIGINT,
    state_abbr=TEXT,
    lat=DOUBLE,
    long=DOUBLE,
    pop_estimate_2022=BIGINT,
    place_fips=TEXT,
    sum_lev=TEXT,
    url=TEXT,
    lsadc=TEXT,
    display_name=TEXT,
    parent_id=BIGINT,
    address=TEXT,
)
TECHSTACKS = _build_schema(row_no=BIGINT, place_id=BIGINT, name=TEXT, type=TEXT)
CHANGE_HEADER = _build_schema(
    change_id=BIGINT, op=TEXT, changed_at=TIMESTAMP, published_at=TIMESTAMP
)

RAW_SCHEMAS = {
    "contacts": CONTACTS,
    "entities": ENTITIES,
    "techstacks": TECHSTACKS,
    **{
        tenant.table: _build_schema(**{tenant.id_column: TEXT}, place_id=BIGINT)
        for tenant in TENANTS
    },
    "crm_accounts": _build_schema(external_id=TEXT, tenant=TEXT, owner_name=TEXT),
    "csv_lines": _build_schema(
        line_id=BIGINT, dataset=TEXT, file_id=BIGINT, line_text=TEXT
    ),
    "contact_changes": StructType(CHANGE_HEADER.fields + CONTACTS.fields),
    "entity_changes": StructType(CHANGE_HEADER.fields + ENTITIES.fields),
    "techstack_changes": StructType(
        CHANGE_HEADER.fields + drop_schema_fields(TECHSTACKS, "row_no").fields
    ),
    "mapping_changes": StructType(
        [*CHANGE_HEADER, *_build_schema(tenant=TEXT, external_id=TEXT, place_id=BIGINT)]
    ),
    "search_requests": _build_schema(
        request_id=BIGINT,
        kind=TEXT,
        field_name=TEXT,
        term=TEXT,
        tech_term=TEXT,
        comparison=TEXT,
        threshold=DOUBLE,
    ),
}

CORE_TABLES = ("contacts", "entities", "techstacks")
MAPPING_TABLES = tuple(tenant.table for tenant in TENANTS)
BASE_TABLES = CORE_TABLES + MAPPING_TABLES

# The only contact columns that the search table uses.
LISTING_KEY = ("id", "emails", "title", "place_id")

# The change feed for each core table, the feed shared by all mapping tables, and each table's merge keys.
FEEDS = {
    "contacts": "contact_changes",
    "entities": "entity_changes",
    "techstacks": "techstack_changes",
}
MAPPING_FEED = "mapping_changes"
CHANGE_KEYS = {
    "contacts": ["id"],
    "entities": ["place_id"],
    "techstacks": ["place_id", "name", "type"],
    **{tenant.table: [tenant.id_column] for tenant in TENANTS},
}
