"""Split a batch of texts into words on ASCII whitespace without allocating a Python object per word."""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from contactlake.llm.arrays import hash_words, lengths_to_offsets, splitmix64

WORD_PREFIX_BYTES = 24

_WORD_BYTE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
# Row `n` selects the first `n` bytes of a word prefix.
_BYTE_PREFIX_MASKS = (
    np.tri(WORD_PREFIX_BYTES + 1, WORD_PREFIX_BYTES, -1, np.uint8) * 255
).view("<u8")


class WordBatch:
    """The flattened words of a batch of texts; the words of text `i` span `bounds[i]` to `bounds[i + 1]`.

    `heads` packs each word's first `WORD_PREFIX_BYTES` into a row of integers, which identifies it unless it `is_long`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, b" " * WORD_PREFIX_BYTES])
        in_word = np.frombuffer(self._data.translate(_WORD_BYTE_TABLE), bool)
        self._starts, self._ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        lengths = self._ends - self._starts
        self.is_long = lengths >= WORD_PREFIX_BYTES
        # Words never contain spaces, so after XOR maps spaces to zero, a zero-padded prefix still encodes its length.
        xored_bytes = np.frombuffer(self._data, np.uint8) ^ ord(" ")
        self.heads = (
            sliding_window_view(xored_bytes, WORD_PREFIX_BYTES)
            .view(f"V{WORD_PREFIX_BYTES}")[self._starts, 0, None]
            .view("<u8")
        )
        self.heads &= _BYTE_PREFIX_MASKS.take(lengths, axis=0, mode="clip")

    def spelt(self, mask: np.ndarray) -> Iterator[bytes]:
        """Return the full bytes of each word selected by `mask`."""
        return map(
            self._data.__getitem__,
            map(slice, self._starts[mask].tolist(), self._ends[mask].tolist()),
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full word."""
        first, second, third = self.heads.T
        hashes = splitmix64(first + splitmix64(second + splitmix64(third)))
        hashes[self.is_long] = hash_words(list(self.spelt(self.is_long)))
        return hashes
