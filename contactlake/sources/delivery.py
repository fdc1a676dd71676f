"""Validate a delivery of CSV files and map their fields to columns by header name."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    bool_or,
    col,
    count,
    get,
    lower,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from contactlake.operators.joins import join_lookup
from contactlake.operators.ordering import add_row_numbers_by_run, preview
from contactlake.sources.csv_lines import read_chunks
from contactlake.sources.csv_records import FILE_KEY, split_records
from contactlake.sources.files import FileInfo
from contactlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Sort columns for records, prefixed to avoid collisions with source columns.
_RECORD_ORDER_COLUMNS = ["_record_file_id", "_record_chunk", "_record_position"]


class Delivery:
    """A set of CSV files, parsed once. Invalid files are skipped without failing the rest of the load."""

    def __init__(self, chunks_df: DataFrame):
        self.spark = chunks_df.sparkSession
        self._records = materialize(
            _with_record_metadata(split_records(chunks_df)), "records"
        )
        self._files = materialize(_validate_files(self._records), "files")
        for dataset, file_id, status in (
            self._files.filter("status != 'ok'")
            .select(*FILE_KEY, "status")
            .toLocalIterator()
        ):
            logger.warning(
                "Skipping unreadable %s file %d: %s", dataset, file_id, status
            )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        datasets: Sequence[str] | None = None,
        file_infos: Sequence[FileInfo] | None = None,
    ) -> "Delivery":
        """Load datasets (all by default) from a folder, logging skipped files. See `csv_lines` for supported layouts."""
        return cls(read_chunks(spark, folder, datasets, file_infos))

    def report(self) -> DataFrame:
        """Return each file's `status` and, if it is `ok`, its `row_count` and lowercase `column_names`."""
        return self._files.select(*FILE_KEY, "status", "row_count", "column_names")

    def columns(self, dataset: str) -> list[str]:
        """Return the distinct column names across a dataset's valid files, in order of first appearance."""
        columns_df = self._files.filter(col("dataset") == dataset).select(
            "file_id", posexplode("column_names")
        )
        first_seen_df = columns_df.groupBy("col").agg(
            F.min(struct("file_id", "pos")).alias("at")
        )
        return [
            row.col for row in sorted(first_seen_df.collect(), key=lambda row: row.at)
        ]

    def read(
        self, dataset: str, columns: Sequence[str], row_number_column: str | None = None
    ) -> DataFrame:
        """Return a dataset's records as string columns, with nulls for missing columns and missing trailing fields.

        If `row_number_column` is set, prepend a column numbering the records 1..n by file, then by position in the file.
        """
        records_df = self._bind(dataset, columns)
        return (
            add_row_numbers_by_run(
                records_df,
                _RECORD_ORDER_COLUMNS[:-1],
                _RECORD_ORDER_COLUMNS[-1],
                row_number_column,
            )
            if row_number_column
            else records_df
        ).drop(*_RECORD_ORDER_COLUMNS)

    def head(self, dataset: str, columns: Sequence[str], n: int = 5) -> DataFrame:
        """Return the first `n` records of a dataset, in the same format as `read`."""
        return preview(self._bind(dataset, columns), n, _RECORD_ORDER_COLUMNS).drop(
            *_RECORD_ORDER_COLUMNS
        )

    def cells(self) -> DataFrame:
        """Return one row per non-header field of every valid file, with its 1-based column `ordinal` and `value`."""
        fields_df = _filter_data_records(self._records, self._files).select(
            *FILE_KEY, posexplode("fields").alias("index", "value")
        )
        return fields_df.select(*FILE_KEY, (col("index") + 1).alias("ordinal"), "value")

    def _bind(self, dataset: str, columns: Sequence[str]) -> DataFrame:
        indexes = [
            (array_position("column_names", name) - 1).cast("int") for name in columns
        ]
        dataset_filter = col("dataset") == dataset
        files_df = self._files.filter(dataset_filter).withColumn(
            "indexes", array(*indexes)
        )
        values = [get("fields", col("indexes")[i]) for i in range(len(columns))]
        records_df = _filter_data_records(
            self._records.filter(dataset_filter), files_df
        )
        return records_df.select("file_id", "chunk", "position", *values).toDF(
            *_RECORD_ORDER_COLUMNS, *columns
        )


def _with_record_metadata(records_df: DataFrame) -> DataFrame:
    """Add the metadata needed to validate files without scanning `fields`. A header is always first in its chunk."""
    return records_df.withColumns(
        {
            "width": array_size("fields"),
            "possible_header": when(col("position") == 0, col("fields")),
        }
    )


def _validate_files(records_df: DataFrame) -> DataFrame:
    column_names = col("names")
    is_valid = col("status") == "ok"
    header = min_by("possible_header", "chunk")
    headers_df = (
        records_df.filter("possible_header IS NOT NULL")
        .groupBy(*FILE_KEY)
        .agg(
            F.min("chunk").alias("header_chunk"),
            transform(header, lower).alias("names"),
        )
    )
    file_stats_df = records_df.groupBy(*FILE_KEY).agg(
        bool_or("open_quote").alias("open_quote"),
        count("width").alias("record_count"),
        F.max("width").alias("width"),
    )
    status = (
        when(col("open_quote"), "open_quote")
        .when(col("record_count") == 0, "empty")
        .when(
            array_size(array_distinct(column_names)) < array_size(column_names),
            "repeated_column",
        )
        .when(col("width") > array_size(column_names), "too_wide")
        .otherwise("ok")
    )
    return (
        file_stats_df.join(headers_df, FILE_KEY, "left")
        .withColumn("status", status)
        .select(
            *FILE_KEY,
            "status",
            when(is_valid, col("record_count") - 1).otherwise(0).alias("row_count"),
            when(is_valid, column_names).otherwise(array()).alias("column_names"),
            "header_chunk",
        )
    )


def _filter_data_records(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    valid_df = join_lookup(
        records_df.filter("fields IS NOT NULL"),
        files_df.filter("status = 'ok'"),
        FILE_KEY,
    )
    return valid_df.filter("position > 0 OR chunk != header_chunk")
