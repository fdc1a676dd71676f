"""Tests for null markers, whitespace trimming, type casting and ID generation."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from contactlake.functions.text import NULL_MARKERS, WHITESPACE
from contactlake.operators.cleaning import (
    cast_string_columns,
    lowercase_columns,
    parse_timestamp,
)
from contactlake.plans.cleaning import clean_tables, clean_values
from contactlake.sources.tables import create_inline_table
from tests.support import rows


def apply_transform(spark, texts, transform) -> dict:
    """Apply `transform` to a `value` column of `texts` and return a mapping from input to output."""
    df = create_inline_table(spark, enumerate(texts), "index int, value string")
    return {
        text: value for text, (_, value) in zip(texts, rows(transform(df)), strict=True)
    }


def test_null_markers_are_matched_exactly_before_trimming(spark):
    expected = dict.fromkeys(NULL_MARKERS) | {
        " NA ": "NA",
        "Null": "Null",
        " \t": "",
        None: None,
    }
    assert apply_transform(spark, expected, clean_values) == expected


def test_trims_all_unicode_whitespace_and_nothing_else(spark):
    padded = {
        text: "a é"
        for space in WHITESPACE
        for text in (f"{space}a é", f"a é{space}{space}")
    }
    expected = padded | {text: text for text in ("\u200ba\ufeff", "~x~", "\x00", "à")}
    assert apply_transform(spark, expected, clean_values) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_timestamps_to_utc_and_invalid_ones_to_null(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        "Tue Mar 05 2024 10:00:00 GMT-0500 (Eastern Standard Time)": datetime(
            2024, 3, 5, 15, tzinfo=UTC
        ),
        "Sun Dec 31 2024 00:00:00 GMT+0530": datetime(2024, 12, 30, 18, 30, tzinfo=UTC),
        " (est.) 2024-03-05 (import)": datetime(2024, 3, 5, tzinfo=UTC),
        "2024-03-05T10:00:00.000001": datetime(2024, 3, 5, 10, 0, 0, 1, tzinfo=UTC),
        "2024-03-05 10:00:00.5+01:00": datetime(
            2024, 3, 5, 9, 0, 0, 500_000, tzinfo=UTC
        ),
    }
    expected |= dict.fromkeys(
        ["2023-02-29", "0000-01-01", "2024-03-05 10:00:60", "2024-03-05 10:00:00+05:99"]
    )
    expected |= dict.fromkeys(
        ["2024-03-05Z", "2024", "now", "2024-03-05T10:00:00.1234567", "(x)", None]
    )
    assert (
        apply_transform(spark, expected, lambda df: parse_timestamp(df, "value"))
        == expected
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("bigint", {" 12.0": 12, "+007": 7, "12.5": None, "1,200": None, "١": None}),
        ("bigint", {str(-(2**63)): -(2**63), str(2**63): None}),
        (
            "double",
            {
                "-1.5e2": -150.0,
                ".5": 0.5,
                "1e999": None,
                "Infinity": None,
                "1d": None,
                "0x1p3": None,
            },
        ),
        ("boolean", {"TRUE": True, "false ": False, "yes": None, "1": None}),
    ],
)
def test_cast_to_declared_type_returns_null_for_invalid_values(
    spark, data_type, expected
):
    schema = StructType.fromDDL(f"value {data_type}")
    assert (
        apply_transform(spark, expected, lambda df: cast_string_columns(df, schema))
        == expected
    )


def test_types_are_inferred_from_all_values(spark):
    records = [("1", "1", "true", "1", None), ("NA", "2.0", "FALSE", "x", "")]
    df = create_inline_table(
        spark, records, "a string, `b.c` string, d string, e string, f string"
    )
    assert list(dict(cast_string_columns(df).dtypes).values()) == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]


def test_column_names_that_differ_only_in_case_are_rejected(spark):
    with pytest.raises(ValueError, match="only in case"):
        lowercase_columns(spark.range(1).select("id", col("id").alias("ID")))


def test_contacts_without_ids_get_sequential_ids_and_keep_duplicates(spark):
    raw_df = create_inline_table(
        spark, [(" Mayor",), ("Clerk",), ("Mayor",)], "Title string"
    )
    cleaned_tables = clean_tables({"contacts": raw_df, "entities": raw_df})
    assert rows(cleaned_tables["contacts"], "id", "title") == [
        (1, "Mayor"),
        (2, "Clerk"),
        (3, "Mayor"),
    ]
    assert rows(cleaned_tables["entities"]) == [("Clerk",), ("Mayor",)]
