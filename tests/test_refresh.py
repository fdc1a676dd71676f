"""Tests that full loads are atomic, idempotent and resumable."""

import pytest
from contactlake.plans import crm
from contactlake.plans.quality import check_contacts, quarantine_invalid_rows
from contactlake.plans.search_table import search_rows
from contactlake.schemas import TENANT_A, TENANTS
from tests.support import create_cleaned_tables, rows, make_technology_records, values


@pytest.fixture
def tables(spark):
    return create_cleaned_tables(
        spark,
        contacts=[
            {"id": 1, "place_id": 1, "title": "Mayor", "created_at": "2024-01-01"},
            {"id": 2, "emails": "none"},
        ],
        entities=[{"place_id": 1}],
        techstacks=make_technology_records({1: ["Pay"]}),
        customera=[{"sfdc_id": "A1", "place_id": 1}],
        customerb=[{"hubspot_id": "B1", "place_id": 1}],
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(warehouse, tables):
    checked_df = check_contacts(tables["contacts"], tables["entities"])
    quarantined_df = quarantine_invalid_rows(warehouse, "contacts", checked_df)
    assert rows(quarantined_df, "id", "problems") == [
        (2, ["bad_email", "no_created_at", "unknown_place"])
    ]
    assert rows(
        warehouse.read("contacts_accepted").union(quarantined_df.drop("problems"))
    ) == rows(tables["contacts"])
    assert quarantine_invalid_rows(
        warehouse, "contacts", checked_df.filter("id = 1")
    ).isEmpty()


def test_export_overwrites_only_the_exported_tenant(spark, tables, tmp_path):
    search_df = search_rows(tables, analyzer=None)
    for tenant in TENANTS:
        crm.export_contacts(search_df, tenant, str(tmp_path))
    assert rows(crm.read_exports(spark, str(tmp_path)), "tenant", "external_id") == [
        ("a", "A1"),
        ("b", "B1"),
    ]
    crm.export_contacts(search_df.replace("A1", "A2"), TENANT_A, str(tmp_path))
    assert rows(crm.read_exports(spark, str(tmp_path)), "tenant", "external_id") == [
        ("a", "A2"),
        ("b", "B1"),
    ]
