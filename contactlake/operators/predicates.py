"""Filter predicates built from user input. Columns and operators are validated; values are never parsed as SQL."""

import math
import operator
from collections.abc import Mapping
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, lower, when
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from contactlake.functions.patterns import matches_pattern, build_substring_pattern
from contactlake.functions.text import quoted

_RANGE_OPERATORS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}
_COMPARISON_OPERATORS = {
    **_RANGE_OPERATORS,
    "=": operator.eq,
    "<>": operator.ne,
    "!=": operator.ne,
    "IN": lambda column, values: column.isin(*values),
    "LIKE": matches_pattern,
    "ILIKE": lambda column, pattern: matches_pattern(lower(column), pattern.lower()),
    "IS NULL": lambda column, _: column.isNull(),
    "IS NOT NULL": lambda column, _: column.isNotNull(),
}


def contains(
    df: DataFrame, column_name: str, term: str, is_lowered: bool = False
) -> Column:
    """Build a case-insensitive substring predicate on a string column. The term is trimmed and may contain wildcards.

    Set `is_lowered` if the column is already lowercase, which allows predicate pushdown.
    """
    column = _resolve_column(df, column_name, StringType)
    if term is None:
        raise ValueError("a search term is required")
    return matches_pattern(
        column if is_lowered else lower(column), build_substring_pattern(term)
    )


def range_predicate(
    df: DataFrame, column_name: str, comparison: str, threshold: Real
) -> Column:
    """Build a predicate comparing a numeric column to a threshold with `>`, `>=`, `<` or `<=`."""
    column = _resolve_column(df, column_name, NumericType)
    if comparison not in _RANGE_OPERATORS:
        raise ValueError(
            f"the comparison must be one of {list(_RANGE_OPERATORS)}, not {comparison!r}"
        )
    if threshold is None or math.isnan(threshold):
        raise ValueError("a numeric threshold is required")
    if (
        isinstance(df.schema[column_name].dataType, IntegralType)
        and abs(threshold) < 2**63 - 1
    ):
        # The equivalent integer bound is exact for large values and can be pushed down to Parquet row-group statistics.
        return _RANGE_OPERATORS[comparison](
            column,
            (
                math.floor(threshold)
                if comparison in (">", "<=")
                else math.ceil(threshold)
            ),
        )
    return _RANGE_OPERATORS[comparison](column, float(threshold))


def comparison_predicate(
    df: DataFrame, column_name: str, comparison: str, value: object = None
) -> Column:
    """Build a SQL predicate comparing a column to a literal, a list, a pattern or another `Column`."""
    op_name = comparison.upper()
    if op_name not in _COMPARISON_OPERATORS:
        raise ValueError(
            f"the comparison must be one of {list(_COMPARISON_OPERATORS)}, not {comparison!r}"
        )
    return _COMPARISON_OPERATORS[op_name](
        _resolve_column(
            df, column_name, StringType if op_name.endswith("LIKE") else DataType
        ),
        value,
    )


def matching_labels(conditions: Mapping[object, Column], label_type: str) -> Column:
    """Return an array with the label of each condition that the row satisfies."""
    labels = array(
        *(
            when(condition, lit(label).cast(label_type))
            for label, condition in conditions.items()
        )
    )
    return array_compact(labels.cast(f"array<{label_type}>"))


def _resolve_column(
    df: DataFrame, column_name: str, expected_type: type[DataType]
) -> Column:
    if column_name not in df.columns:
        raise ValueError(f"unknown column {column_name!r}; there are {df.columns}")
    if not isinstance(df.schema[column_name].dataType, expected_type):
        raise ValueError(
            f"column {column_name!r} is {df.schema[column_name].dataType.simpleString()}, not a {expected_type.__name__}"
        )
    return col(quoted(column_name))
