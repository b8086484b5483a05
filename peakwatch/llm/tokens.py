"""Tokenize documents using a vocabulary file from the ``tokenizers`` library."""

import os
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peakwatch.llm.arrays import (
    from_binary,
    from_lists,
    map_slices,
    mix64,
    concat_ranges,
    to_binary,
)

# Size limits of the per-worker word cache, which is cleared once it exceeds the byte limit.
_CACHE_BYTES = 32 << 20
_CACHE_SLOTS = 1 << 23

# Uncached words are tokenized in small batches, joined by a separator added as a special token.
_TOKENIZER_CALL_BYTES = 4 << 10
_SEPARATOR = "\x01"

# Punctuation that is never part of the preceding word.
_IS_PUNCTUATION = bytes(byte in b".,!?;:#$%&*" for byte in range(256))

# Covers every kind of boundary that ``_find_word_boundaries`` detects, next to the characters that
# tokenizers treat specially.
_PROBE_TEXT = "It's a  test.\n\nIs it?! Yes,no...\t x 12,5 3.\n (a) -\n- É é.  b, 'c' of the New York \n"


class TextEncoder:
    """Encodes documents in Spark tasks, appending ``end_id`` to each and adding no other tokens.

    The vocabulary file is read on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        if not 0 <= end_id < self.n_ids:
            raise ValueError(f"end_id must be an id of the vocabulary, got {end_id}")
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        # A worker process reuses its copy of a broadcast value, so the cache persists across tasks.
        worker_state = self._shared.value
        if "words" not in worker_state:
            worker_state["words"] = _WordTokenCache(worker_state["definition"])
        ids, bounds = worker_state["words"].encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _BinaryColumnBuffer:
    """An append-only binary column, initialised with one empty value."""

    def __init__(self):
        self.data = bytearray()
        self._offsets = bytearray(8)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    def extend(self, values: pa.BinaryArray) -> None:
        data, bounds = from_binary(values)
        self._offsets += (len(self.data) + bounds[1:]).astype(np.int32).tobytes()
        self.data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class _WordTokenCache:
    """Caches token ids per distinct word, which makes encoding several times faster.

    Falls back to encoding whole texts if the tokenizer's ids depend on neighbouring words.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._plain = Tokenizer.from_str(definition)
        self._joining = Tokenizer.from_str(definition)
        for tokenizer in (self._plain, self._joining):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self._joining.add_special_tokens([_SEPARATOR])
        self._forget()
        self._by_word = True
        probe = " ".join(
            [_PROBE_TEXT, *map(str, self._plain.get_added_tokens_decoder().values())]
        )
        expected_ids = self._plain.encode(probe, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([probe]))[0].tolist() == expected_ids
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words.data) > _CACHE_BYTES:
            self._forget()
        data, text_bounds = from_binary(texts)
        splits = (
            _find_word_boundaries(data, text_bounds)
            if self._by_word
            else np.unique(text_bounds)
        )
        encoded = to_binary(data, splits).dictionary_encode()
        id_bytes, word_bounds = from_binary(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        return (
            id_bytes.view(np.int32),
            word_bounds[np.searchsorted(splits, text_bounds)] // 4,
        )

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Look up token ids in up to two hash slots per word, tokenizing and caching any misses."""
        hashes = _hash_words(words)
        slots = hashes % _CACHE_SLOTS
        is_miss = self._lacks(words, slots)
        is_collision = is_miss & (self._entries[slots] > 0)
        slots[is_collision] = (hashes[is_collision] >> 32) % _CACHE_SLOTS
        is_miss[is_collision] = self._lacks(
            words.filter(is_collision), slots[is_collision]
        )
        entries = self._entries[slots]
        misses = words.filter(is_miss)
        if len(misses):
            ids = map_slices(self._tokenize, misses, _TOKENIZER_CALL_BYTES)
            entries[is_miss] = self._entries[slots[is_miss]] = len(
                self._words
            ) + np.arange(len(misses))
            self._words.extend(misses)
            self._ids.extend(ids)
        return self._ids.take(entries)

    def _lacks(self, words: pa.BinaryArray, slots: np.ndarray) -> np.ndarray:
        cached_words = self._words.take(self._entries[slots])
        return pc.not_equal(cached_words, words).to_numpy(
            zero_copy_only=False, writable=True
        )

    def _tokenize(self, words: pa.BinaryArray) -> pa.BinaryArray:
        strings = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        joined = _SEPARATOR.join(["", *strings, ""])
        if self._by_word and joined.count(_SEPARATOR) == len(strings) + 1:
            (encoding,) = self._joining.encode_batch_fast(
                [joined], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            sep_indices = np.flatnonzero(ids == self._joining.token_to_id(_SEPARATOR))
            return to_binary(
                np.delete(ids, sep_indices), sep_indices - np.arange(len(sep_indices))
            )
        encodings = self._plain.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array(
            [np.array(encoding.ids, np.int32).tobytes() for encoding in encodings]
        )

    def _forget(self) -> None:
        self._words, self._ids = _BinaryColumnBuffer(), _BinaryColumnBuffer()
        self._entries = np.zeros(_CACHE_SLOTS, np.int32)


def _hash_words(words: pa.BinaryArray) -> np.ndarray:
    data, bounds = from_binary(words)
    byte_positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(bounds))
    return np.add.reduceat(
        mix64((byte_positions << 8 | data).view(np.uint64)), bounds[:-1]
    )


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: at text edges and before spaces or punctuation."""
    is_visible = (data > ord(" ")) & (data < 127)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    # Two-byte characters from U+00C0 onwards are never whitespace.
    can_start_word = is_visible | (data - np.uint8(0xC3) < 0xE0 - 0xC3)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    is_boundary[1:-1] |= (
        is_letter[:-1]
        & np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & can_start_word[1:]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def ids_checksum(token_ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of a token id array encoded as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids, bounds = from_lists(id_lists)
        ids = ids.astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(ids[a:b]) for a, b in pairwise(bounds.tolist())], pa.int64()
        )

    return checksum(token_ids)
