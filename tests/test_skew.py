"""Physical plan tests for data skew: one key has a third of the rows and broadcast joins are disabled."""

import pytest
from pyspark.sql.functions import count

from contactlake.operators.grouping import count_rows
from contactlake.operators.joins import join_lookup
from contactlake.operators.ordering import top_per_group
from contactlake.plans.quality import reconcile_search_table
from contactlake.plans.search_table import search_rows
from tests.support import create_cleaned_tables, get_executed_plan


@pytest.fixture
def tables(spark, configure):
    """Create skewed tables and scale Spark's size thresholds down to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        }
    )
    contacts = [
        {
            "id": key,
            "place_id": key % 1000 if key % 3 else 1,
            "title": f"Clerk {key**5:x}",
        }
        for key in range(30_000)
    ]
    places = [{"place_id": key} for key in range(900)]
    return create_cleaned_tables(
        spark,
        contacts=contacts,
        entities=places,
        customera=places[:9],
        customerb=places[:5],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_uses_skew_join_with_aggregated_lookup(tables, how):
    joined_df = join_lookup(
        tables["contacts"],
        count_rows(tables["entities"], ["place_id"]),
        "place_id",
        how,
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("place_id").agg(count("title"))
    )


@pytest.mark.parametrize("flatten", [search_rows])
def test_denormalization_uses_skew_join(tables, flatten):
    plan = get_executed_plan(flatten(tables))
    assert "skew=true" in plan
    assert not any(
        node in plan
        for node in ("Broadcast", "Cartesian", "SinglePartition", "BatchEvalPython")
    )


def test_reconciliation_uses_skew_join(tables):
    assert "skew=true" in get_executed_plan(reconcile_search_table(tables))


def test_top_per_group_applies_partial_limit_before_shuffle(tables):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_per_group(tables["contacts"], ["place_id"], ["title"], 3)
    )
