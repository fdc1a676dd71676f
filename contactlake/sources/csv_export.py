"""Portable CSV export: UTF-8, a header in each file, quotes escaped by doubling, and ISO 8601 timestamps in UTC."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contactlake.sources import files

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 1_000_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as CSV files, encoding both null and `''` as an empty field.

    `mode` is Spark's save mode. Even with `overwrite`, raises `FileExistsError` if `path` contains non-export files.
    """
    if unexpected_files := [
        file.name
        for file in files.list_files(df.sparkSession, path)
        if not _is_export_file(file.name)
    ]:
        raise FileExistsError(
            f"{path} holds files that no export wrote, such as {unexpected_files[0]}"
        )
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path, mode)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` without cleaning it. Fails if a header or value does not match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(files.escape_glob(path))


def _is_export_file(filename: str) -> bool:
    return re.fullmatch(r"part-\d+-[-0-9a-f]+[-.]c\d+\.csv", filename) is not None
