"""A fixed-size, direct-mapped cache from words to token ids, with vectorized lookups over batches of text.

Each word hashes to one slot, a 64-byte entry holding the word, its token count and its token ids. A new word evicts
the slot's previous entry. Words that are too long for an entry, or have too many ids, are re-encoded in every batch.
"""

from collections.abc import Callable, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from contactlake.llm.arrays import lengths_to_offsets
from contactlake.llm.words import WORD_PREFIX_BYTES, WordBatch

_MAX_IDS_PER_WORD = 9
_CACHE_ENTRY_DTYPE = np.dtype(
    [
        ("word", "<u8", WORD_PREFIX_BYTES // 8),
        ("count", "<u4"),
        ("ids", "<u4", _MAX_IDS_PER_WORD),
    ]
)
# Row `n` selects the first `n` ids.
_ID_PREFIX_MASKS = np.tri(_MAX_IDS_PER_WORD + 1, _MAX_IDS_PER_WORD, -1, bool)


class WordCache:
    """Encodes texts word by word, calling `encode_word` only on cache misses. Token ids are packed as bytes."""

    def __init__(self, encode_word: Callable[[bytes], bytes], rows: int = 1 << 20):
        self._encode_word = encode_word
        self._table = np.zeros(rows, _CACHE_ENTRY_DTYPE)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Split each text on ASCII whitespace and return the packed token ids of its words."""
        words = WordBatch(texts)
        slots = (words.hashes() % len(self._table)).view(np.int64)
        entries = self._table.take(slots)
        prefix_diff = (entries["word"] ^ words.heads).T
        is_miss = (
            (prefix_diff[0] | prefix_diff[1] | prefix_diff[2]) != 0
        ) | words.is_long

        encoded = list(map(cache(self._encode_word), words.spelt(is_miss)))
        new_ids = np.frombuffer(b"".join(encoded), "<u4")
        new_counts = np.fromiter(map(len, encoded), int) // 4
        self._remember(
            slots[is_miss], words.heads.compress(is_miss, axis=0), new_counts, new_ids
        )

        counts = np.where(is_miss, 0, entries["count"].astype(int))
        cached_ids = (
            entries["ids"]
            .reshape(-1)
            .compress(_ID_PREFIX_MASKS.take(counts, axis=0).reshape(-1))
        )
        counts[is_miss] = new_counts
        ids = np.empty(counts.sum(), "<u4")
        new_id_mask = np.repeat(is_miss, counts)
        ids[new_id_mask], ids[~new_id_mask] = new_ids, cached_ids
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(
                lengths_to_offsets(counts)[words.bounds].tolist()
            )
        ]

    def _remember(
        self,
        slots: np.ndarray,
        prefixes: np.ndarray,
        counts: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        entries = np.zeros(len(slots), _CACHE_ENTRY_DTYPE)
        entries["word"], entries["count"] = prefixes, counts
        entries["ids"] = sliding_window_view(
            np.pad(ids, (0, _MAX_IDS_PER_WORD)), _MAX_IDS_PER_WORD
        )[lengths_to_offsets(counts)[:-1]]
        is_cacheable = counts <= _MAX_IDS_PER_WORD
        self._table.put(slots[is_cacheable], entries.compress(is_cacheable))
