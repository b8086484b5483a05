"""Split batches of texts into words and word shingles."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peakwatch.llm.arrays import (
    counts_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    to_binary,
)

# Maps word bytes to lowercase and ASCII separators to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else 0
    for byte in range(256)
).lower()
_LETTER_CASE_FOLD_TABLE = _CASE_FOLD_TABLE.translate(
    bytes.maketrans(string.digits.encode(), bytes(10))
)

# Non-ASCII spaces and punctuation: Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_UNICODE_SEPARATOR_LEAD_BYTES = (b"\xc2", b"\xe2", b"\xe3")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a case-folded byte buffer.

    Word ``i`` is ``folded[starts[i]:ends[i]]``, and ``bounds`` holds each text's word offsets.
    ``raw`` holds the same bytes with separators intact; ``text_starts`` has each text's offset.
    """

    raw: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.BinaryArray:
        """Return the words as a binary array."""
        return to_binary(
            self.folded[self.folded != 0], counts_to_bounds(self.ends - self.starts)
        )

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most eight) of each word, packed into an integer."""
        return self._bytes_at(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.prefixes(8))
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_idx = concat_ranges(np.ones_like(long_words), n_extra_chunks)
        offsets = self.starts[word_idx] + 8 * chunk_idx
        chunks = self._bytes_at(offsets, np.minimum(self.ends[word_idx] - offsets, 8))
        np.add.at(hashes, word_idx, mix64(mix64(chunks) + chunk_idx.astype(np.uint64)))
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles in text order, and per-text offsets.

        A text with fewer words yields one shingle of all its words; one without words yields none.
        """
        counts = self.counts
        offsets = counts_to_bounds(counts + size - 1)
        padded = np.zeros(offsets[-1] + size, np.uint64)
        padded[concat_ranges(offsets[:-1], counts)] = self.hashes()
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(size):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        n_shingles = np.maximum(counts - size + 1, np.minimum(counts, 1))
        return mix64(
            rolling_hashes[concat_ranges(offsets[:-1], n_shingles)]
        ), counts_to_bounds(n_shingles)

    def code_points(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to character offsets within the given texts."""
        continuations = np.flatnonzero(self.raw & 0xC0 == 0x80)
        starts = self.text_starts[text_idx]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - n_continuations

    def _bytes_at(self, positions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[counts]


def split_words(
    texts: pa.Array, ascii_rules: bool = False, digits: bool = True
) -> Words:
    """Split texts into lowercase words at spaces, punctuation and control characters.

    If ``ascii_rules`` is true, only A-Z are lowercased and all non-ASCII characters are word
    characters. If ``digits`` is false, 0-9 are also separators.
    """
    texts = texts.cast(pa.string()).fill_null("")
    texts = pc.binary_join_element_wise(texts, "", "\n")
    if not ascii_rules:
        texts = _replace_unicode_separators(pc.utf8_lower(texts))
    raw, text_starts = from_binary(texts)
    fold_table = _CASE_FOLD_TABLE if digits else _LETTER_CASE_FOLD_TABLE
    folded = np.frombuffer(raw.tobytes().translate(fold_table) + bytes(8), np.uint8)
    boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        raw, folded, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def _replace_unicode_separators(texts: pa.Array) -> pa.Array:
    raw = from_binary(texts)[0].tobytes()
    if not any(lead_byte in raw for lead_byte in _UNICODE_SEPARATOR_LEAD_BYTES):
        return texts
    return pc.replace_substring_regex(texts, _UNICODE_SEPARATORS, " ")
