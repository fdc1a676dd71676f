"""Tests for tokenization and sequence packing: exact round trips, and bin packing checked against brute force."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from contactlake.llm import queries
from contactlake.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from contactlake.llm.tokens import tokenize_pieces
from contactlake.llm.word_cache import WordCache
from contactlake.sources.tables import create_inline_table
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    with_clashing_columns,
)
from tests.support import rows


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def create_pieces_df(spark, records):
    return create_inline_table(
        spark, records, "doc_id bigint, piece int, length bigint"
    ).repartition(3)


def split_documents_reference(records, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def assert_contiguous_and_get_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 70))
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), capacity)
    subset_sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_bin_plan_for_trillions_of_pieces_is_compact_and_assigns_each_once():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**12) // length + 1 for length in range(1, 513)}
    plan = list(plan_bins(counts, 512))
    assigned_counts = Counter()
    for pattern, n_bins in plan:
        assert sum(pattern.elements()) <= 512
        assigned_counts.update(
            {length: n_pieces * n_bins for length, n_pieces in pattern.items()}
        )
    assert assigned_counts == counts and len(plan) < 4 * 512


def test_packing_fills_bins_where_best_fit_decreasing_is_suboptimal(spark):
    pieces_df = create_pieces_df(
        spark, [(doc_id, 0, length) for doc_id, length in enumerate([4, 3, 3] * 200)]
    )
    assert assert_contiguous_and_get_lengths(pack_pieces(pieces_df, 10)) == [10] * 200


def test_long_and_short_documents_are_interleaved_evenly_across_sequences(spark):
    pieces_df = create_pieces_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate([8] * 300 + [2] * 2800)],
    )
    piece_length = dict(rows(pack_pieces(pieces_df, 8), "sequence_id", "length"))
    assert list(piece_length) == list(range(1000))
    for start in range(900):
        assert (
            27
            <= sum(
                piece_length[sequence_id] == 8
                for sequence_id in range(start, start + 100)
            )
            <= 33
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(2)
    symbols = [
        *"   \n\t\v\x1c\x00\xa0　aB1.'sΣİé😀世́",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "word",
        "'ll",
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(60))) for _ in range(600)]
    records = list(
        enumerate([None, "", " ", "a " * 15, "a " * 16, "long text " * 20_000, *texts])
    )
    pieces_df = tokenize_pieces(
        with_clashing_columns(documents(spark, records)), tokenizer_path(name), 1, 16
    )
    assert rows(pieces_df) == list(split_documents_reference(records, name, 16))


@given(
    st.lists(
        st.lists(
            st.lists(
                st.sampled_from([b" ", b"\n", b"\0", b"a", b"b" * 7, b"c" * 23])
            ).map(b"".join)
        )
    )
)
def test_word_cache_encodes_correctly_under_collisions(batches):
    def encode_word(word):
        return zlib.crc32(word).to_bytes(4) * (len(word) % 11)

    cache = WordCache(encode_word, rows=3)
    for texts in batches * 2:
        assert cache.encode(texts) == [
            b"".join(map(encode_word, text.split())) for text in texts
        ]


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id} " * doc_id) for doc_id in range(25)]
    )
    packed_df = pack_pieces(tokenize_pieces(docs_df, tokenizer_path(), 1, 32), 32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert len(sequence.ids) == 4 * sequence.length


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    packed_df = pack_pieces(
        with_clashing_columns(
            create_pieces_df(spark, [(1, 0, 2)] * 3 + [(None, None, 2)] * 2)
        ),
        4,
    )
    assert assert_contiguous_and_get_lengths(packed_df) == [4, 4, 2]
    assert_clashing_columns_intact(packed_df)


def test_empty_input_returns_no_rows(spark):
    assert not rows(
        pack_pieces(tokenize_pieces(documents(spark, []), tokenizer_path(), 1, 8), 8)
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(create_pieces_df(spark, [(1, 0, length)]), 8)


def test_query_packs_sample_into_minimum_number_of_sequences(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir("sf0.01"))
    records = rows(
        spark.read.parquet(f"{sample_dir('sf0.01')}/documents.parquet"),
        "doc_id",
        "text",
    )
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in split_documents_reference(
            records, queries.TOKENIZER_FILE, 4096
        )
    ]
    assert rows(packed_df.drop("sequence_id", "offset")) == expected
    sequence_lengths = assert_contiguous_and_get_lengths(packed_df)
    assert max(sequence_lengths) == 4096 and len(sequence_lengths) == -(
        -sum(sequence_lengths) // 4096
    )
