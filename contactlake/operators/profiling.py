"""Exact column profiling. Each profile is a small DataFrame with one row per column or per reported value."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    element_at,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from contactlake.functions.text import quoted
from contactlake.operators.distributions import exact_summary
from contactlake.operators.grouping import stable_max_by, count_rows
from contactlake.operators.joins import union_all
from contactlake.operators.ordering import top_per_group
from contactlake.sources.tables import create_inline_table

COLUMN_KEY = ["table_name", "column_name"]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def per_table(
    tables: Mapping[str, DataFrame], profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `profile` to each table and union the results, adding a `table_name` column."""
    return union_all(
        profile(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all columns in a single pass, returning one row of metrics per `column_name`."""
    metric_structs = [
        struct(
            lit(name).alias("column_name"),
            *(
                metric.alias(metric_name)
                for metric_name, metric in build_metrics(col(quoted(name))).items()
            ),
        )
        for name in df.columns
    ]
    return df.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def cells(df: DataFrame, data_type: str = "string") -> DataFrame:
    """Unpivot all columns into `column_name` and `column_value` rows, dropping null values."""
    if not df.columns:
        return create_inline_table(
            df.sparkSession, [], f"column_name string, column_value {data_type}"
        )
    cast_df = df.select(
        *(col(quoted(name)).cast(data_type).alias(name) for name in df.columns)
    )
    return cast_df.unpivot([], None, "column_name", "column_value").filter(
        "column_value IS NOT NULL"
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` and `column_count` of each table."""

    def get_shape(table: DataFrame) -> DataFrame:
        return table.agg(
            count("*").alias("row_count"), lit(len(table.columns)).alias("column_count")
        )

    return per_table(tables, get_shape)


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, along with the table's row and column counts."""
    counts = aggregate_per_column(
        df, lambda column: {"non_null": count(column), "row_count": count("*")}
    )
    ordinal = array_position(lit(df.columns), col("column_name")).cast("int")
    return counts.select(
        "column_name",
        ordinal.alias("ordinal"),
        element_at(lit([data_type for _, data_type in df.dtypes]), ordinal).alias(
            "data_type"
        ),
        "non_null",
        "row_count",
        lit(len(df.columns)).alias("column_count"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Return the `missing_count` of each column that contains nulls."""
    return aggregate_per_column(
        df, lambda column: {"missing_count": count("*") - count(column)}
    ).filter("missing_count > 0")


def top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent non-null values of each column, breaking ties by lowest value."""
    counts = count_rows(cells(df), ["column_name", "column_value"])
    top_k = top_per_group(
        counts, ["column_name"], [desc("row_count"), "column_value"], k, "value_rank"
    )
    return top_k.select("column_name", "value_rank", "column_value", "row_count")


def describe_categorical(unpivoted_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the count, distinct count, mode and mode frequency of `column_value` per group."""
    return (
        count_rows(unpivoted_df, [*group, "column_value"])
        .groupBy(*group)
        .agg(
            F.sum("row_count").alias("non_null"),
            count("*").alias("distinct_count"),
            stable_max_by("column_value", "row_count").alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )


def describe_numeric(unpivoted_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of `column_value` per group."""
    return exact_summary(unpivoted_df, group, "column_value", QUARTILES)


def describe_all(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return summary statistics per table and column. Statistics that do not apply to a column's type are null."""
    spark = next(iter(tables.values())).sparkSession
    column_metadata = [
        (name, column, column in _numeric_columns(table))
        for name, table in tables.items()
        for column in table.columns
    ]
    categorical_values = per_table(
        tables, lambda table: cells(table.drop(*_numeric_columns(table)))
    )
    numeric_values = per_table(
        tables,
        lambda table: cells(
            table.select(*map(quoted, _numeric_columns(table))), "double"
        ),
    )
    stats = describe_categorical(categorical_values, COLUMN_KEY).unionByName(
        describe_numeric(numeric_values, COLUMN_KEY), allowMissingColumns=True
    )
    return (
        create_inline_table(
            spark,
            column_metadata,
            "table_name string, column_name string, is_numeric boolean",
        )
        .join(stats, COLUMN_KEY, "left")
        .withColumn("non_null", zeroifnull("non_null"))
        .withColumn(
            "distinct_count", when(~col("is_numeric"), zeroifnull("distinct_count"))
        )
        .drop("is_numeric")
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
