"""Parse CSV files into records in parallel, with support for multiline quoted fields.

Spark's `multiLine` reader uses one task per file, maps columns by position and cannot report why a file is
malformed. This module groups a file's lines into chunks instead. Each chunk computes its ending quote state for both
possible starting states (outside or inside quotes), and a window over just those flags resolves the actual starting
state. All chunks are then parsed in parallel, and only records that cross a chunk boundary are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from contactlake.sources.scratch import materialize

FILE_KEY = ["dataset", "file_id"]
LINES_PER_CHUNK = 4096

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\n]*+'


def chunk_within_partitions(
    lines_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Concatenate the lines of a text scan into chunks within each partition, avoiding a shuffle.

    `lines_df` has `file_path`, `file_block_start` and each line's `value`. Within a block, `part` orders the chunks.
    """

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_offset = 0
        for batch in batches:
            block_ends = [
                pc.run_end_encode(batch[name]).run_ends
                for name in ("file_path", "file_block_start")
            ]
            bounds = np.unique(
                np.concatenate([np.arange(0, len(batch), lines_per_chunk), *block_ends])
            )
            text = pc.binary_join(
                pa.ListArray.from_arrays(bounds, batch["value"]), "\n"
            )
            chunks = batch.drop_columns("value").take(bounds[:-1])
            yield chunks.append_column(
                "part", pa.array(line_offset + bounds[:-1])
            ).append_column("text", text)
            line_offset += len(batch)

    chunks_df = lines_df.mapInArrow(
        concat_lines,
        "file_path string, file_block_start bigint, part bigint, text string",
    )
    return chunks_df.withColumn("text", concat("text", lit("\n")))


def chunk_archive_lines(
    lines_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Group an archive's `line_text` into chunks. Archive rows are unordered, so this shuffles by `line_id`."""
    chunk_id = expr(f"struct(0L AS split, line_id div {lines_per_chunk:d} AS part)")
    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))["line_text"]
    return lines_df.groupBy(*FILE_KEY, chunk_id.alias("chunk")).agg(
        concat(array_join(sorted_lines, "\n"), lit("\n")).alias("text")
    )


def split_records(chunks_df: DataFrame) -> DataFrame:
    """Parse chunks of physical lines into CSV records.

    `chunks_df` has `dataset`, `file_id` and the `text` of complete lines, ordered within a file by `chunk`. The result
    has each record's `fields`, ordered by `chunk`, then by `position`, which is consecutive within a chunk. Every file
    produces at least one row, with null fields if necessary. `open_quote` marks files with an unterminated quote.
    """
    flag_columns = ["is_first", "starts_open", "open_quote"]
    # Few chunks have a flag set. Materializing them gives Spark their size, so it can broadcast them to avoid shuffling text.
    quote_states_df = materialize(
        _compute_quote_states(chunks_df).filter(" OR ".join(flag_columns)),
        "quote-states",
    )
    text = (
        when(col("is_first"), _strip_bom(col("text")))
        .when(col("starts_open"), _prepend_open_quote(col("text")))
        .otherwise(col("text"))
    )
    records = regexp_extract_all(
        text, lit(rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"), 1
    )
    raw_records_df = (
        chunks_df.join(quote_states_df, [*FILE_KEY, "chunk"], "left")
        .fillna(False, flag_columns)
        .select(
            *FILE_KEY,
            "chunk",
            "open_quote",
            "starts_open",
            "opened_in",
            posexplode_outer(when(~col("open_quote"), records)).alias(
                "position", "record"
            ),
        )
    )
    return _merge_record_fragments(raw_records_df).select(
        *FILE_KEY,
        "chunk",
        "position",
        "open_quote",
        _split_fields(col("record")).alias("fields"),
    )


def _compute_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Compute whether each chunk starts inside quotes (`starts_open`) and, if so, where that record began (`opened_in`)."""
    text = col("text")
    flags_df = chunks_df.select(
        *FILE_KEY,
        "chunk",
        _ends_inside_quotes(text).alias("from_outside"),
        _ends_inside_quotes(_prepend_open_quote(text)).alias("from_inside"),
        when(
            text.startswith(_BYTE_ORDER_MARK), _ends_inside_quotes(_strip_bom(text))
        ).alias("from_start"),
        _prepend_open_quote(text)
        .rlike(rf"\A(?:{_CLOSED_FIELD},)*+{_CLOSED_FIELD}\n")
        .alias("closes"),
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("chunk")
    running_window, preceding_window, full_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, -1, Window.unboundedFollowing)
    )
    from_outside = coalesce(when(col("is_first"), col("from_start")), "from_outside")
    from_inside = col("from_inside")
    # A chunk preserves, flips or resets the quote state, so the state is the last reset value plus later flips, modulo 2.
    last_reset = last(
        when(from_outside == from_inside, from_outside.cast("int") + col("flips")),
        ignorenulls=True,
    ).over(running_window)
    starts_record = ~col("starts_open") | col("closes")
    return (
        flags_df.withColumn("is_first", row_number().over(file_window) == 1)
        .withColumn(
            "flips",
            F.sum((from_outside & ~from_inside).cast("int")).over(running_window),
        )
        .withColumn(
            "ends_open", (zeroifnull(last_reset) + col("flips")).bitwiseAND(1) == 1
        )
        .withColumn("starts_open", lag("ends_open", default=False).over(file_window))
        .select(
            *FILE_KEY,
            "chunk",
            "is_first",
            "starts_open",
            last("ends_open").over(full_window).alias("open_quote"),
            F.max(when(starts_record, col("chunk")))
            .over(preceding_window)
            .alias("opened_in"),
        )
    )


def _merge_record_fragments(raw_records_df: DataFrame) -> DataFrame:
    """Reassemble records that cross chunk boundaries. Each keeps the chunk and position of its first fragment."""
    record = col("record")
    is_continuation = col("starts_open") & (col("position") == 0)
    is_fragment = coalesce(is_continuation | record.endswith("\n"), lit(False))
    fragment = struct(
        "chunk",
        when(is_continuation, substr(record, lit(2))).otherwise(record).alias("text"),
    )
    merged_df = (
        raw_records_df.filter(is_fragment)
        .groupBy(
            *FILE_KEY,
            "open_quote",
            when(is_continuation, col("opened_in"))
            .otherwise(col("chunk"))
            .alias("start"),
        )
        .agg(
            F.max("position").alias("position"),
            array_join(sort_array(collect_list(fragment))["text"], "").alias("record"),
        )
        .withColumnRenamed("start", "chunk")
    )
    records_df = (
        raw_records_df.filter(~is_fragment)
        .select(*merged_df.columns)
        .unionByName(merged_df)
    )
    without_trailing_cr = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    return records_df.withColumn("record", without_trailing_cr)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Any text after the closing quote is kept as is."""
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"(.*)', group)
        for group in (1, 2)
    )
    value = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), value).otherwise(field)


def _ends_inside_quotes(text: Column) -> Column:
    return ~text.rlike(rf"\A(?:{_CLOSED_FIELD}[,\n])*+\z")


def _prepend_open_quote(text: Column) -> Column:
    """Prepend a quote so that text starting inside a quoted field can be parsed independently."""
    return concat(lit('"'), text)


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
