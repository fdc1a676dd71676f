"""Read raw tables from a data directory, where each is stored as `<name>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contactlake.schemas import BASE_TABLES, RAW_SCHEMAS

type Tables = dict[str, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = BASE_TABLES
) -> Tables:
    """Read raw tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Spark knows its size and can read it without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
