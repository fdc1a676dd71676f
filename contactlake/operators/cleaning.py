"""Table-wide cleaning steps. Each is a projection or a single aggregation with a map-side combine."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, isnan, lit, when
from pyspark.sql.types import StructType

from contactlake.functions.parsing import (
    parse_bigint,
    parse_boolean,
    parse_double,
    parse_instant,
    strip_parenthesized_text,
)
from contactlake.functions.text import quoted, trim_whitespace, null_if_marker

_PARSERS = {
    "bigint": parse_bigint,
    "double": parse_double,
    "boolean": parse_boolean,
    "timestamp": parse_instant,
}


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names. Raises ValueError if this produces duplicate names."""
    names = [name.lower() for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"column names differ only in case: {df.columns}")
    return df.toDF(*names)


def nullify_missing_markers(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Replace missing-value markers in string columns, and NaN in floating-point columns, with null."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    replacements = {name: null_if_marker(name) for name in text_columns(df)}
    replacements |= {
        name: when(~isnan(quoted(name)), col(quoted(name))) for name in float_columns
    }
    return df.withColumns(
        {name: value for name, value in replacements.items() if name not in exclude}
    )


def trim_strings(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Trim every string column. Whitespace-only values become `''`, not null."""
    return df.withColumns(
        {
            name: trim_whitespace(name)
            for name in text_columns(df)
            if name not in exclude
        }
    )


def parse_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column as timestamps, ignoring parenthesized text. Unparseable values become null."""
    trimmed = df.withColumn(
        column, strip_parenthesized_text(quoted(column))
    ).withColumn(column, trim_whitespace(column))
    return trimmed.withColumn(column, parse_instant(col(quoted(column))))


def drop_duplicates(df: DataFrame, position_column: str | None = None) -> DataFrame:
    """Deduplicate rows. If given, `position_column` is excluded from the comparison and its minimum is kept."""
    if position_column is None:
        return df.distinct()
    dedup_columns = [quoted(name) for name in df.columns if name != position_column]
    return (
        df.groupBy(*dedup_columns)
        .agg(F.min(position_column).alias(position_column))
        .select(*map(quoted, df.columns))
    )


def cast_string_columns(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Cast string columns to the types in `schema`, or to inferred types without one. Invalid values become null."""
    types = (
        {field.name: field.dataType.simpleString() for field in schema}
        if schema
        else _infer_column_types(df)
    )
    target_types = {
        name: types[name]
        for name in text_columns(df)
        if types.get(name, "string") != "string"
    }
    if unsupported := set(target_types.values()) - _PARSERS.keys():
        raise ValueError(f"cannot parse text as {sorted(unsupported)}")
    trimmed = df.withColumns({name: trim_whitespace(name) for name in target_types})
    return trimmed.withColumns(
        {
            name: _PARSERS[data_type](col(quoted(name)))
            for name, data_type in target_types.items()
        }
    )


def infer_types(df: DataFrame, group: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's `non_null` count and `inferred_type`, the first type that all of its strings parse as."""
    text = col(value_column)
    type_checks = {
        "bigint": ~text.contains(".") & parse_bigint(text).isNotNull(),
        "double": parse_double(text).isNotNull(),
        "boolean": parse_boolean(text).isNotNull(),
    }
    candidate_types = [
        when(bool_and(when(text.isNotNull(), check)), name)
        for name, check in type_checks.items()
    ]
    return (
        df.withColumn(value_column, null_if_marker(value_column))
        .withColumn(value_column, trim_whitespace(value_column))
        .groupBy(*group)
        .agg(
            count(value_column).alias("non_null"),
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        )
    )


def _infer_column_types(df: DataFrame) -> dict[str, str]:
    names = [quoted(name) for name in text_columns(df)]
    if not names:
        return {}
    column_types = infer_types(
        df.unpivot([], names, "column_name", "value"), ["column_name"], "value"
    )
    return dict(column_types.select("column_name", "inferred_type").collect())
