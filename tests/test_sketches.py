"""Tests comparing sketch-based estimates with exact results."""

import random
from collections import Counter

import pytest

from contactlake.operators.sketches import (
    approx_distinct,
    approx_frequent,
    approx_quantiles,
)
from contactlake.plans.crm import estimate_reach
from contactlake.sources.tables import create_inline_table
from tests.support import create_cleaned_tables, rows, make_technology_records


def test_approx_distinct_is_within_tolerance(spark):
    df = spark.range(200_000).selectExpr(
        "id", "repeat(' ', int(id % 3)) AS blank", "double(NULL) AS nothing"
    )
    expected = [
        ("blank", 200_000, 3),
        ("id", 200_000, pytest.approx(200_000, rel=0.05)),
        ("nothing", 0, 0),
    ]
    assert rows(approx_distinct(df)) == expected


def test_approx_quantiles_return_input_values_within_rank_tolerance(spark):
    squares_df = (
        spark.range(100_000)
        .selectExpr("string(NULL) AS g", "id * id AS v")
        .repartition(4)
    )
    df = squares_df.union(
        create_inline_table(
            spark, [("one", 5), ("one", None), ("none", None)], "g string, v bigint"
        )
    )
    *large_group_rows, p25_row, p99_row = rows(
        approx_quantiles(df, ["g"], "v", [25, 99])
    )
    assert [p25_row, p99_row] == [("one", 25, 1, 5), ("one", 99, 1, 5)] and len(
        large_group_rows
    ) == 2
    for _, percentile, count, estimate in large_group_rows:
        assert (
            count == 100_000
            and (estimate**0.5).is_integer()
            and abs(estimate**0.5 - 1000 * percentile) <= 100
        )


def test_approx_frequent_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    counts = Counter({"hot": 33_000, "": 500, "borderline": 450, "too rare": 399})
    counts.update(map(str, range(100_000 - counts.total())))
    shuffled = random.Random(0).sample([*counts.elements(), *[None] * 5000], 105_000)
    frequent_df = approx_frequent(create_inline_table(spark, zip(shuffled), "v string"))
    estimates = dict(rows(frequent_df, "column_value", "estimated_count"))
    assert {"hot", ""} <= estimates.keys() <= {"hot", "", "borderline"}
    assert all(
        abs(estimate - counts[value]) <= 100 for value, estimate in estimates.items()
    )


def test_estimate_reach_deduplicates_email_addresses(spark):
    contacts = [
        {"id": n, "place_id": 1, "emails": f"m{n}@x.example"} for n in range(6000)
    ]
    contacts += [
        {"id": n, "place_id": 2, "emails": f"M{n}@X.example "}
        for n in range(3000, 9000)
    ]
    tables = create_cleaned_tables(
        spark,
        contacts=[*contacts, {"id": 0, "place_id": 3, "emails": " "}],
        techstacks=make_technology_records(
            {
                1: ["Pay", "PAY", "maps"],
                2: ["pay"],
                3: ["pay"],
                4: ["maps"],
                None: ["pay"],
            }
        ),
        customera=[
            {"sfdc_id": key, "place_id": place}
            for key, place in (("x", 1), ("y", 1), ("z", 2), (None, 3))
        ],
        customerb=[{"hubspot_id": "h", "place_id": place} for place in (3, 4, None)],
    )
    assert rows(estimate_reach(tables)) == [
        ("a", "maps", 1, pytest.approx(6000, rel=0.05)),
        ("a", "pay", 2, pytest.approx(9000, rel=0.05)),
        ("b", "maps", 1, 0),
        ("b", "pay", 1, 0),
    ]
