"""Score toxicity using compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a document is compressed
with both, and is flagged as toxic if the toxic dictionary saves at least a calibrated number of extra bytes. Logistic
regression converts the count and density of flagged windows into a probability.

Compression is word-based: each word is encoded as two fixed-width hash codes, one for its stem and one for the full
word. On raw characters, a short insult saves fewer bytes than a chance match of two syllables, which causes false
positives.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, xxhash64

from contactlake.llm.arrays import hash_words, splitmix64, sigmoid, iter_utf8_texts
from contactlake.llm.frames import limit_arrow_batch_size, unpack_rows, pack_row

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_STEM_BYTES = 6
_CODE_BYTES = 8
_WINDOW_BYTES = 16 * 2 * _CODE_BYTES
_PASSAGE_WINDOWS = 16
# Zstandard stores a window uncompressed unless it shrinks by several bytes. Padding with zeros guarantees that it
# does, so even small savings are measurable.
_DICTIONARY_PREFIX = bytes(32)
_CANDIDATE_THRESHOLDS = (1, 2, 3, 4, 6, 9)
_MIN_EVIDENCE = 5.0
_MIN_ODDS_RATIO = 16.0
_FOLDS = 5


class ToxicityModel(NamedTuple):
    """Per-class dictionaries, the minimum byte savings that flag a window, and the logistic regression weights."""

    ordinary_dictionary: bytes
    toxic_dictionary: bytes
    window_threshold: int
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 4000,
    max_sample_chars: int = 20_000,
    dictionary_bytes: int = 32 << 10,
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Samples up to `sample_per_class` documents per class by hash, then drops those longer than `max_sample_chars`.
    Classes are reweighted to match their proportions across all labels. Null labels, ids and texts are skipped, a
    document with conflicting labels is treated as toxic, and duplicates count once. With no labels, the model
    classifies nothing as toxic.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    ordinary_labels, toxic_labels = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_per_class)
        for label in (0, 1)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(ordinary_labels.union(toxic_labels)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .filter(length("text") <= max_sample_chars)
        .toArrow()
        .sort_by("doc_id")
    )
    encoded_docs = [
        _encode_words(text) for text in iter_utf8_texts(sample["text"].combine_chunks())
    ]
    prior = class_counts.get(1, 0) / max(1, sum(class_counts.values()))
    return _fit_model(
        encoded_docs, sample["toxic"].to_numpy().astype(bool), prior, dictionary_bytes
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that `text` is toxic, computed from all its windows.

    Scoring depends only on each row's text and needs no shuffle, so identical texts get identical scores and empty
    input returns no rows. A text that is null or has no words scores 0. An existing `score` column is overwritten;
    other columns pass through.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _build_compressors(
            model.ordinary_dictionary, model.toxic_dictionary
        )
        for texts in batches:
            gains_per_doc = (
                _compute_window_gains(_encode_words(text), *compressors)
                for text in iter_utf8_texts(texts)
            )
            logits = [
                (
                    _compute_gain_features(gains, model.window_threshold)
                    @ model.weights
                    if len(gains)
                    else -np.inf
                )
                for gains in gains_per_doc
            ]
            yield pa.array(sigmoid(np.array(logits, float)))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("score", score("text"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    scored = score_toxicity(docs.select(pack_row(docs), "text"), model)
    return unpack_rows(scored.filter(col("score") < threshold), {})


def _encode_words(text: bytes) -> np.ndarray:
    """Return one row per word with the hash codes of its stem and full form, ignoring case and punctuation."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    return np.column_stack(
        [~hash_words([word[:_STEM_BYTES] for word in words]), hash_words(words)]
    )


def _build_compressors(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=14,
        hash_log=16,
        chain_log=16,
        search_log=3,
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors


def _compute_window_gains(
    codes: np.ndarray,
    ordinary_compressor: zstandard.ZstdCompressor,
    toxic_compressor: zstandard.ZstdCompressor,
) -> np.ndarray:
    """Return the bytes saved per window by compressing with the toxic dictionary instead of the ordinary one."""
    data = codes.astype("<u8", copy=False).tobytes()
    windows = (
        _DICTIONARY_PREFIX + data[offset : offset + _WINDOW_BYTES] + _DICTIONARY_PREFIX
        for offset in range(0, len(data), _WINDOW_BYTES)
    )
    return np.array(
        [
            len(ordinary_compressor.compress(window))
            - len(toxic_compressor.compress(window))
            for window in windows
        ],
        int,
    )


def _compute_gain_features(gains: np.ndarray, threshold: int) -> np.ndarray:
    """Build regression features from the toxic windows' count, fraction and savings (overall and peak per passage)."""
    savings = np.where(gains >= threshold, gains, 0)
    n_toxic = np.count_nonzero(savings)
    n_windows = len(gains)
    peak_savings = np.convolve(savings, np.ones(_PASSAGE_WINDOWS, int)).max()
    return np.array(
        [
            1,
            *np.log1p([n_toxic, peak_savings, n_windows]),
            *np.sqrt([n_toxic / n_windows, savings.sum() / n_windows]),
        ]
    )


def _fit_model(
    encoded_docs: Sequence[np.ndarray],
    labels: np.ndarray,
    prior: float,
    dictionary_bytes: int,
) -> ToxicityModel:
    """Train the dictionaries on all deduplicated documents, and calibrate on out-of-fold compression gains."""
    unique_indices = _select_non_duplicate_indices(encoded_docs)
    encoded_docs, labels = [encoded_docs[index] for index in unique_indices], labels[
        unique_indices
    ]
    folds = np.arange(len(encoded_docs)) % _FOLDS
    vocabulary, counts = _count_codes(encoded_docs, folds, labels)
    total_counts = counts.sum(axis=0)
    out_of_fold_compressors = [
        _build_compressors(
            *_train_dictionaries(
                vocabulary, total_counts - fold_counts, dictionary_bytes
            )
        )
        for fold_counts in counts
    ]
    gains_per_doc = [
        _compute_window_gains(codes, *out_of_fold_compressors[fold])
        for codes, fold in zip(encoded_docs, folds, strict=True)
    ]
    return ToxicityModel(
        *_train_dictionaries(vocabulary, total_counts, dictionary_bytes),
        *_calibrate(gains_per_doc, labels, prior),
    )


def _count_codes(
    encoded_docs: Sequence[np.ndarray], folds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes that occur in more than one document, and their document frequencies per fold and class."""
    all_codes = np.concatenate([np.empty(0, np.uint64), *map(np.unique, encoded_docs)])
    all_codes.sort()
    vocabulary = np.unique(all_codes[1:][all_codes[1:] == all_codes[:-1]])
    counts = np.zeros((_FOLDS, 2, len(vocabulary)), np.int32)
    for codes, fold, is_toxic in zip(encoded_docs, folds, labels, strict=True):
        left, right = (
            np.searchsorted(vocabulary, codes, side) for side in ("left", "right")
        )
        counts[fold, int(is_toxic), left[left < right]] += 1
    return vocabulary, counts


def _select_non_duplicate_indices(encoded_docs: Sequence[np.ndarray]) -> list[int]:
    """Return the indices of the documents to train on, skipping near-duplicates.

    Otherwise, the words of a heavily duplicated document would appear typical of its class.
    """
    seen, unique_indices = set(), []
    for index, codes in enumerate(encoded_docs):
        words = codes[:, 1]
        sketch = set(
            np.unique(
                splitmix64(
                    splitmix64(splitmix64(words) + np.roll(words, 1))
                    + np.roll(words, 2)
                )
            )[:16]
        )
        if 2 * len(sketch & seen) < len(sketch):
            unique_indices.append(index)
            seen |= sketch
    return unique_indices


def _train_dictionaries(
    vocabulary: np.ndarray, counts: np.ndarray, max_bytes: int
) -> list[bytes]:
    """Build each class's dictionary from the codes that are far more frequent in that class than in the other.

    Codes common to both classes would save the same bytes with either dictionary. Selected codes are sorted by
    log-likelihood ratio, with the highest at the end of the dictionary, where matches are cheapest to encode.
    """
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected_counts = class_proportions * counts.sum(axis=0)
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected_counts, 1e-9))
    ).sum(axis=0)
    rates = counts / class_proportions
    contents = []
    for class_rates, other_rates in (rates, rates[::-1]):
        selected = np.flatnonzero(
            (log_likelihood_ratio >= _MIN_EVIDENCE)
            & (class_rates >= _MIN_ODDS_RATIO * other_rates)
        )
        ranked = selected[np.argsort(log_likelihood_ratio[selected], kind="stable")]
        contents.append(
            (b"\xff" * _CODE_BYTES + vocabulary[ranked].astype("<u8").tobytes())[
                -max_bytes:
            ]
        )
    return [content + b"\xff" * _CODE_BYTES for content in contents]


def _calibrate(
    gains_per_doc: Sequence[np.ndarray], labels: np.ndarray, prior: float
) -> tuple[int, np.ndarray]:
    """Return the window threshold with the lowest logistic regression loss, and the weights fitted for it."""
    if labels.all() or not labels.any():
        intercept_only = np.zeros_like(_compute_gain_features(np.zeros(1, int), 1))
        intercept_only[0] = np.log((prior + 1e-9) / (1 - prior + 1e-9))
        return 1, intercept_only
    sample_weights = np.where(
        labels, prior / labels.mean(), (1 - prior) / (1 - labels.mean())
    )
    fits = {
        threshold: _fit_logistic_regression(
            np.array(
                [_compute_gain_features(gains, threshold) for gains in gains_per_doc]
            ),
            labels,
            sample_weights,
        )
        for threshold in _CANDIDATE_THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return best_threshold, fits[best_threshold][1]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with a small L2 penalty using damped Newton steps. Return its loss and weights."""
    l2_penalty = 0.1
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - labels))
            + l2_penalty * weights
        )
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= 0.5 * np.linalg.solve(hessian, gradient)
    return (
        sample_weights
        @ np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)),
        weights,
    )
