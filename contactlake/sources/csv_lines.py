"""Read the physical lines of a delivery in parallel, from CSV files or an archive table.

The following file layouts are supported for each dataset:

- files named after the dataset: `contacts.csv`, `contacts-2024.csv.gz`, `places.csv`, `customerA_mapping.csv`;
- a subfolder of files at any depth, each with its own header: `contacts/1.csv`, `contacts/2024/a.csv`;
- part files split on line boundaries: `dataset=contacts/file_id=1/part-00000.txt`.

Other files are logged and skipped. An archive is the table `csv_lines.parquet`, with one row per line.
"""

import logging
import re
from collections import Counter
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, struct, url_decode

from contactlake.operators.joins import join_lookup
from contactlake.schemas import MAPPING_TABLES
from contactlake.sources import files
from contactlake.sources.csv_records import (
    FILE_KEY,
    chunk_within_partitions,
    chunk_archive_lines,
)
from contactlake.sources.tables import create_inline_table, read_table, table_path

logger = logging.getLogger(__name__)

ARCHIVE_TABLE = "csv_lines"

_DATASET_ALIASES = {
    "places": "entities",
    **{f"{table}_mapping": table for table in MAPPING_TABLES},
}
_WHOLE_FILE_PATTERN = re.compile(
    r"(?P<dataset>\w+?)(?:/(?P<file_id>0|[1-9]\d{0,17})|(?:[-. /]|_\d).*?)??\.csv(?:\.gz|\.bz2)?"
)
_PART_FILE_PATTERN = re.compile(
    r"dataset=(?P<dataset>[^/]+)/file_id=(?P<file_id>-?\d+)/part-(?P<piece>\d+)[^/]*"
)
_HIDDEN_FILE_PATTERN = re.compile(r"(?:^|/)[_.]")
# Success markers and checksum files created by Spark's writers.
_METADATA_FILE_PATTERN = re.compile(r"(?:^|/)(?:_SUCCESS|\.[^/]*\.crc)$")


class _FilePart(NamedTuple):
    """A physical file and its byte offset within the logical delivered file, which may have one or more parts."""

    dataset: str
    file_id: int
    offset: int
    path: str


def read_chunks(
    spark: SparkSession,
    folder: str,
    datasets: Sequence[str] | None = None,
    file_infos: Sequence[files.FileInfo] | None = None,
) -> DataFrame:
    """Read datasets (all by default) as line chunks from an archive or CSV files. Pass `file_infos` to reuse a listing."""
    dataset_filter = (
        lit(True) if datasets is None else col("dataset").isin(list(datasets))
    )
    if files.exists(spark, table_path(folder, ARCHIVE_TABLE)):
        return chunk_archive_lines(
            read_table(spark, folder, ARCHIVE_TABLE).filter(dataset_filter)
        )
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    parts = []
    for part in _find_file_parts(
        file_infos or files.list_files(spark, folder, with_hidden=True)
    ):
        if datasets is None or part.dataset in datasets:
            parts.append(part)
        else:
            logger.warning(
                "Not loading %s: the dataset %s is not asked for",
                part.path,
                part.dataset,
            )
    parts_df = create_inline_table(
        spark, parts, "dataset string, file_id bigint, offset bigint, path string"
    )
    # Scanning an empty file yields no rows, so prepend a blank line to keep every file in the load report.
    blank_lines_df = parts_df.filter("offset = 0").selectExpr(
        *FILE_KEY, "struct(-1L AS split, 0L AS part) AS chunk", r"'\n' AS text"
    )
    lines_df = spark.read.text(
        [files.escape_glob(part.path) for part in parts], lineSep="\n"
    )
    chunks_df = chunk_within_partitions(
        lines_df.select("_metadata.file_path", "_metadata.file_block_start", "value")
    )
    path = url_decode(replace(col("file_path"), lit("+"), lit("%2B")))
    chunk_id = struct(
        (col("offset") + col("file_block_start")).alias("split"), "part"
    ).alias("chunk")
    return (
        join_lookup(chunks_df.withColumn("path", path), parts_df, "path")
        .select(*FILE_KEY, chunk_id, "text")
        .union(blank_lines_df)
    )


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Restore an archived delivery to a new folder. Large files are written in parallel as multiple part files."""
    sort_columns = [*FILE_KEY, "line_id"]
    sorted_df = archive_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_df.select(*FILE_KEY, "line_text").write.partitionBy(*FILE_KEY).text(folder)


def _find_file_parts(file_infos: Sequence[files.FileInfo]) -> list[_FilePart]:
    """Return the files that match a supported layout, assigning unused IDs in name order to those without their own."""
    part_files, whole_files = [], []
    for file in file_infos:
        if _METADATA_FILE_PATTERN.search(file.name):
            continue
        if _HIDDEN_FILE_PATTERN.search(file.name):
            logger.warning(
                "Not loading %s: a name that starts with '_' or '.' is hidden",
                file.path,
            )
        elif match := _PART_FILE_PATTERN.fullmatch(file.name):
            part_files.append((match, file))
        elif match := _WHOLE_FILE_PATTERN.fullmatch(file.name.lower()):
            whole_files.append((match, file))
        else:
            logger.warning(
                "Not loading %s: it is not named like a CSV file of a dataset",
                file.path,
            )
    used_ids = {
        int(match["file_id"])
        for match, _ in part_files + whole_files
        if match["file_id"]
    }
    unused_ids = (file_id for file_id in count(1) if file_id not in used_ids)

    parts, file_sizes = [], Counter()
    for match, file in sorted(part_files, key=lambda item: int(item[0]["piece"])):
        file_key = (unquote(match["dataset"]), int(match["file_id"]))
        parts.append(_FilePart(*file_key, file_sizes[file_key], file.path))
        file_sizes[file_key] += file.size
    for match, file in whole_files:
        dataset = _DATASET_ALIASES.get(match["dataset"], match["dataset"])
        is_id_available = (
            match["file_id"] and (dataset, int(match["file_id"])) not in file_sizes
        )
        file_key = (
            dataset,
            int(match["file_id"]) if is_id_available else next(unused_ids),
        )
        logger.info("Reading %s as %s file %d", file.name, *file_key)
        parts.append(_FilePart(*file_key, 0, file.path))
        file_sizes[file_key] = file.size
    return parts
