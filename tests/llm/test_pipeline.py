"""Stage-by-stage tests of the corpus pipeline on a synthetic corpus with known cases. The insults are fictitious."""

import math
import random
from collections import Counter

import pytest

import corpus_pipeline
from contactlake.sources.scratch import materialize
from contactlake.sources.tables import create_inline_table
from tests.llm.support import (
    assert_clashing_columns_intact,
    with_clashing_columns,
    words,
)
from tests.support import rows, values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
NOTICE = "This notice stands under many documents."
TOXIC_DOC_IDS = set(range(0, 300, 10))


def write_corpus(spark, data_dir, records, labels):
    docs_df = create_inline_table(spark, records, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS n_lines", "3 AS position"
    )
    with_clashing_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    create_inline_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(
            words(rng, 80) + ["gronk", "snivelwort"] * (doc_id in TOXIC_DOC_IDS)
        )
        for doc_id in range(300)
    }
    texts |= {doc_id: f"{texts[doc_id]}\n{NOTICE}" for doc_id in (1, 2, 3, 290)}
    texts |= {
        301: texts[5],
        302: f"{texts[6]} and more",
        303: None,
        304: "",
        305: " ".join(words(rng, 6000)),
    }
    records = [
        (doc_id, text, None, ["hot", "hot", "hot", "b", None][doc_id // 2 % 5], None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(250)]
    edge_case_records = [records[7], (None, "a row without an id", "en", "b", 0)]
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), records + edge_case_records, labels
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir))
    return results


def lost(before_df, after_df):
    return Counter(values(before_df, "doc_id")) - Counter(values(after_df, "doc_id"))


def test_all_stages_except_last_preserve_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes
    assert set(rows(stages["mixing"], "score", "n_lines", "position")) == {(1, 2, 3)}
    assert_clashing_columns_intact(stages["mixing"])


def test_toxicity_stage_drops_only_toxic_documents(stages):
    assert lost(stages["input"], stages["toxicity"]).keys() == TOXIC_DOC_IDS


def test_line_dedup_keeps_duplicate_line_in_last_remaining_document(stages):
    deduped_df = stages["line_dedup"]
    assert not lost(stages["toxicity"], deduped_df)
    assert values(deduped_df.filter(deduped_df["text"].contains(NOTICE)), "doc_id") == [
        3
    ]
    assert all(
        n_chars == len(text) for text, n_chars in rows(deduped_df, "text", "n_chars")
    )


def test_near_dedup_removes_exact_and_near_duplicates(stages):
    assert lost(stages["line_dedup"], stages["near_dedup"]) == Counter([7, 301, 302])


def test_mixing_downsamples_only_the_dominant_source(stages):
    before, after = (
        Counter(values(stages[name], "source")) for name in ("near_dedup", "mixing")
    )
    assert (before - after).keys() == {"hot"} and after["hot"] < 0.8 * before["hot"]


def test_mixing_meets_exact_quotas_for_skewed_and_rare_sources(spark):
    sizes = {f"site{rank}": 9000 // rank for rank in range(1, 61)} | {
        "rare": 1,
        None: 2,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs_df = create_inline_table(
        spark, enumerate(sources), "doc_id bigint, source string"
    )
    mean_size = len(sources) / len(sizes)
    quotas = {
        source: min(size, math.ceil(math.sqrt(mean_size * size)))
        for source, size in sizes.items()
    }
    assert (
        Counter(row.source for row in corpus_pipeline.mix(spark, docs_df, "").collect())
        == quotas
    )


def test_every_mixed_document_is_packed(stages):
    assert values(stages["packing"].filter("piece = 0"), "doc_id") == values(
        stages["mixing"], "doc_id"
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
