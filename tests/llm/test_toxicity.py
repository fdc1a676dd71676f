"""Tests for toxicity scoring on held-out documents. The insults are fictitious."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from contactlake.llm import queries
from contactlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from contactlake.sources.tables import create_inline_table
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import rows, values

INSULTS = ["Gronk", "blatherskite,", "snivelwort!", "möppel"]


def create_labels_df(spark, records):
    return create_inline_table(spark, records, "doc_id bigint, toxic int")


def generate_text(rng, n_insults):
    tokens = words(rng, rng.randrange(40, 300), 2000) + rng.choices(
        INSULTS, k=n_insults
    )
    return " ".join(rng.sample(tokens, len(tokens)))


def scores(spark, model, texts):
    return [
        score
        for _, score in rows(
            score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    records = [(doc_id, generate_text(rng, 4 * toxic)) for doc_id, toxic in labels]
    edge_case_records = [(None, "x"), (500, None), (501, ""), (502, "y"), *records[:9]]
    edge_case_labels = [
        (None, 1),
        (500, 1),
        (501, 1),
        (502, None),
        (999, 1),
        *labels[:9],
    ]
    docs_df = with_clashing_columns(documents(spark, records + edge_case_records))
    return train_toxicity(
        docs_df,
        create_labels_df(spark, labels + edge_case_labels),
        sample_per_class=300,
    )


def test_classifies_unseen_documents_correctly(spark, model):
    rng = random.Random(1)
    actual_scores = scores(
        spark,
        model,
        [generate_text(rng, n_insults) for n_insults in [0] * 50 + [4] * 50],
    )
    assert (
        max(actual_scores[:50]) < queries.TOXICITY_THRESHOLD <= min(actual_scores[50:])
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    long_text = " ".join(words(rng, 30_000, 2000))
    clean_score, toxic_score = scores(
        spark, model, [long_text, f"{long_text} {generate_text(rng, 60)}"]
    )
    assert clean_score < queries.TOXICITY_THRESHOLD <= toxic_score


def test_texts_without_words_score_zero(spark, model):
    assert scores(spark, model, [None, "", " ...\n"]) == [0, 0, 0]
    assert scores(spark, model, []) == []


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    records = [(1, "w1 w2"), (1, "w1 w2"), (None, None), (2, " ".join(INSULTS * 20))]
    filtered_df = drop_toxic(
        with_clashing_columns(documents(spark, records)).withColumn("score", lit(9)),
        model,
        0.3,
    )
    assert rows(filtered_df, "doc_id", "score") == [(None, 9), (1, 9), (1, 9)]
    assert_clashing_columns_intact(filtered_df)


@pytest.mark.parametrize("labelled", [[], [(1, 0)]])
def test_model_without_toxic_examples_scores_zero(spark, labelled):
    untrained_model = train_toxicity(
        documents(spark, [(1, "some text")]), create_labels_df(spark, labelled)
    )
    assert scores(spark, untrained_model, ["some text"]) == pytest.approx([0], abs=1e-6)


def test_query_meets_auc_precision_and_recall_targets_on_held_out_documents(
    spark, sample_dir
):
    scored_df = queries.toxicity_scores(spark, sample_dir("sf0.1"))
    labelled_rows = scored_df.join(
        spark.read.parquet(f"{sample_dir('sf0.1')}/labels.parquet"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in labelled_rows
    )
    score, predicted, toxic = np.array(
        [(row.score, row.predicted, row.toxic) for row in labelled_rows if row.held_out]
    ).T
    assert (score[toxic == 1][:, None] > score[toxic == 0]).mean() >= 0.95
    assert toxic[predicted == 1].mean() >= 0.9 and predicted[toxic == 1].mean() >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir('sf0.001')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label = expr("IF(crc32(CAST(doc_id AS STRING)) % 4 = 2, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    original_df, flipped_df = (
        queries.toxicity_scores(spark, data_dir)
        for data_dir in (sample_dir("sf0.001"), str(tmp_path))
    )
    assert values(original_df, "score") == values(flipped_df, "score")
