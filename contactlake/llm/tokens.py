"""Tokenize documents and split them into pieces that fit in a training sequence."""

import string
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from contactlake.llm.arrays import iter_text_slices, iter_utf8_texts
from contactlake.llm.frames import limit_arrow_batch_size
from contactlake.llm.word_cache import WordCache

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
_ID_BYTES = 4
_SLICE_BYTES = 1 << 18
_PUNCTUATION = string.punctuation.encode()
# Latin, Greek and Cyrillic letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEXT = " It's  a\ttest,\n\nof 12 camelCase WORDS - naïve ́ 世界 dots... marks?!' \r\n\v\fend. "


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `max_length` tokens; the last may be shorter.

    Returns `doc_id`, the zero-based `piece` index, its `start` token offset, its `length`, and its `ids` as unsigned
    little-endian 32-bit integers. `tokenizer_path` points to a file in the `tokenizers` library format and is read
    only on the driver.

    A null or empty text produces one piece containing only `end_id`. Rows with null or duplicate ids are tokenized
    like any other, extra columns are ignored, and empty input returns no rows.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        ids += _pack_ids([end_id])
        for piece_index, start in enumerate(
            range(0, len(ids) // _ID_BYTES, max_length)
        ):
            piece_ids = ids[_ID_BYTES * start : _ID_BYTES * (start + max_length)]
            yield doc_id, piece_index, start, len(piece_ids) // _ID_BYTES, piece_ids

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encode" not in broadcast.value:
            broadcast.value["encode"] = _build_encoder(broadcast.value["definition"])
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                encoded = broadcast.value["encode"](
                    list(iter_utf8_texts(batch["text"][row_slice]))
                )
                rows = zip(batch["doc_id"][row_slice].to_pylist(), encoded, strict=True)
                yield pa.record_batch(
                    list(
                        zip(
                            *(
                                piece
                                for row in rows
                                for piece in split_into_pieces(*row)
                            )
                        )
                    ),
                    schema=_PIECE_SCHEMA,
                )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, from_arrow_schema(_PIECE_SCHEMA)
    )


def _build_encoder(tokenizer_json: str) -> Callable[[Sequence[bytes]], Iterable[bytes]]:
    """Build a function that encodes texts as packed token ids.

    Uses cached per-word encoding if that matches full-text encoding on a probe text.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_text = partial(_encode_full_text, tokenizer)
    char_mapping = _build_char_mapping(tokenizer)
    encode_word = _build_word_encoder(tokenizer, char_mapping)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe_text = " ".join([_PROBE_TEXT, "".join(char_mapping), *added_tokens]).encode()
    supports_word_encoding = b"".join(
        map(encode_word, probe_text.split())
    ) == encode_text(probe_text)
    return (
        WordCache(encode_word).encode
        if supports_word_encoding
        else partial(map, encode_text)
    )


def _build_char_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter to its normalized, pre-tokenized form, omitting letters that cause a word to be split."""
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        letter: parts[0][0][1:-1]
        for letter in _LETTERS
        if len(parts := pre_tokenize(normalize(f"a{letter}a"))) == 1
    }


def _build_word_encoder(
    tokenizer: Tokenizer, char_mapping: dict[str, str]
) -> Callable[[bytes], bytes]:
    """Build a single-word encoder with a fast path that calls the tokenizer model directly.

    The fast path handles the common case of letters followed by optional punctuation.
    """
    all_chars_mapped = frozenset(char_mapping).issuperset
    translation_table = str.maketrans(char_mapping)
    tokenize = tokenizer.model.tokenize
    encode_suffix = lru_cache(maxsize=1024)(partial(_encode_full_text, tokenizer))

    def encode_word(word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        if not stripped or not all_chars_mapped(
            letters := stripped.decode(errors="replace")
        ):
            return _encode_full_text(tokenizer, word)
        return _pack_ids(
            [token.id for token in tokenize(letters.translate(translation_table))]
        ) + encode_suffix(word[len(stripped) :])

    return encode_word


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
