"""Test helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from contactlake.plans.cleaning import clean_table, clean_tables
from contactlake.schemas import BASE_TABLES, RAW_SCHEMAS
from contactlake.sources.tables import Tables, table_path

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def create_raw_table(
    spark: SparkSession, name: str, records: Iterable[dict] = ()
) -> DataFrame:
    """Create a DataFrame with the table's raw schema. Fields missing from a record are null."""
    return spark.createDataFrame(_to_arrow_table(name, records), RAW_SCHEMAS[name])


def create_cleaned_tables(spark: SparkSession, **records: Iterable[dict]) -> Tables:
    """Create and clean the five base tables. Omitted tables are empty."""
    return clean_tables(
        {
            name: create_raw_table(spark, name, records.get(name, ()))
            for name in BASE_TABLES
        }
    )


def create_cleaned_table(
    spark: SparkSession, name: str, records: Iterable[dict]
) -> DataFrame:
    """Create and clean a single table or change feed."""
    return clean_table(create_raw_table(spark, name, records))


def write_data_dir(data_dir: Path, **records: Iterable[dict]) -> str:
    """Write every raw table to `data_dir` as Parquet and return the path. Omitted tables are empty."""
    for name in RAW_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, records.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def land(landing_dir: Path, name: str, records: Iterable[dict]) -> None:
    """Write the records to a new Parquet file in the landing directory."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, records),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )


def make_change_record(
    change_id: int, op: str, hour: float, delay_hours: float = 0, **row: object
) -> dict:
    """Build a change feed record with `changed_at` set to `hour` hours after `START_TIME`."""
    changed_at = START_TIME + timedelta(hours=hour)
    published_at = changed_at + timedelta(hours=delay_hours)
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "published_at": published_at,
        **row,
    }


def make_technology_records(
    names_by_place: dict[int | None, Iterable[str | None]],
) -> list[dict]:
    """Build sequentially numbered technology records from a mapping of place ID to technology names."""
    pairs = [
        (place_id, name) for place_id, names in names_by_place.items() for name in names
    ]
    return [
        {"row_no": row_no, "place_id": place_id, "name": name}
        for row_no, (place_id, name) in enumerate(pairs, 1)
    ]


def make_csv_line_records(files: Sequence[tuple[str, str]]) -> list[dict]:
    """Build `csv_lines` records from (dataset, content) pairs, numbered from 1 and returned in reverse order."""
    lines = [
        {"dataset": dataset, "file_id": file_id, "line_text": line}
        for file_id, (dataset, content) in enumerate(files, 1)
        for line in content.removesuffix("\n").split("\n")
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines, 1)][::-1]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a sorted list of tuples."""
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    return to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted ascending with nulls first."""
    return [value for [value] in rows(df, column)]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


class ShuffleMetrics(NamedTuple):
    """Shuffle write totals, in bytes and records, for the jobs triggered by an action."""

    size: int
    records: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run an action and return the total shuffle bytes and records written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return ShuffleMetrics(
        sum(s.shuffleWriteBytes() for s in stages),
        sum(s.shuffleWriteRecords() for s in stages),
    )


def _to_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(RAW_SCHEMAS[name]))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)
