"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
their input columns. Nulls, empty and long texts, ties, duplicate rows and empty tables are handled as documented by
each stage's operator, and extra columns pass through regardless of their names.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from contactlake.llm.frames import unpack_rows, pack_row
from contactlake.llm.line_dedup import drop_repeated_lines
from contactlake.llm.mixing import mix_sources, compute_tempered_weights
from contactlake.llm.packing import pack_pieces
from contactlake.llm.queries import (
    SEQUENCE_LENGTH,
    TOXICITY_THRESHOLD,
    tokenize_documents,
    train_toxicity_model,
)
from contactlake.llm.similarity_join import drop_near_duplicates
from contactlake.llm.toxicity import drop_toxic
from contactlake.sources.scratch import materialize_step
from contactlake.sources.tables import table_path


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across documents and recompute `n_chars`. Documents that become empty are kept."""
    cleaned = drop_repeated_lines(docs.select(pack_row(docs), "doc_id", "text"))
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return unpack_rows(cleaned.select(row.alias("row")), {})


def deduplicate_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the target source weights and return them in interleaved order."""
    scheduled = mix_sources(
        docs.select(pack_row(docs), "doc_id", "source"), compute_tempered_weights(docs)
    )
    return unpack_rows(scheduled.filter("in_mix").orderBy("position"), {})


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its token IDs and its position in a packed sequence."""
    return pack_pieces(tokenize_documents(docs), SEQUENCE_LENGTH).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
