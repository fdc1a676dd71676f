"""Predefined queries over the corpus operators. Each takes a session and a data directory, and returns a DataFrame."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from contactlake.llm.exact_dedup import mark_exact_duplicates, sha256
from contactlake.llm.line_dedup import drop_repeated_lines
from contactlake.llm.main_text import extract_main_text, train_extractor
from contactlake.llm.mixing import mix_sources, compute_tempered_weights
from contactlake.llm.neighbours import build_index, search_index
from contactlake.llm.packing import pack_pieces
from contactlake.llm.similarity_join import find_similarity_components
from contactlake.llm.tokens import tokenize_pieces
from contactlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from contactlake.llm.warc import extract_page_id, read_archives, write_archives
from contactlake.sources.scratch import scratch_path
from contactlake.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = _table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = _table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring ASCII case."""
    return mark_exact_duplicates(
        _table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return find_similarity_components(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and read the records back."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    return read_archives(spark, archive_dir).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha256(col("text")).alias("kept_sha256")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that downsamples oversized sources."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_tempered_weights(docs))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` and the labels in `data_dir`, excluding the 25% holdout set."""
    return train_toxicity(
        docs, _table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of token ids, using the tokenizer in the `TOKENIZER_DIR` directory."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_pieces(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_LENGTH)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
