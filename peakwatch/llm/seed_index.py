"""Join every seed in a corpus to its first occurrence with one shuffle of packed blocks.

Each seed is packed into eight bytes: 48 bits of its hash and the low 16 bits of its position. The
document key and high position bits are stored once per document span. Seeds are hash-partitioned
into ranges whose number scales with the corpus, so range size stays roughly constant.

Only the first occurrence of a seed in each batch slice is held in memory while a range is sorted,
so a frequent seed costs one entry per slice. Its other occurrences are then streamed and looked up.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.arrays import (
    counts_to_bounds,
    from_binary,
    slice_batches,
    mix64,
    bounds_to_row_indices,
    run_starts,
    split_by_size,
    to_binary,
    to_lists,
)
from peakwatch.llm.chaining import PassageRule
from peakwatch.llm.frames import get_shuffle_partitions
from peakwatch.llm.words import split_words

# A document is keyed by its id (or a hash if the id is null) and the checksum of its text.
DOCUMENT_KEYS = ["doc", "text_crc32"]

# Target bytes of input text per hash range.
_RANGE_BYTES = 4 << 20

# Bytes of packed repeats merged at once, which limits the size of intermediate arrays.
_MERGE_BYTES = 4 << 20

# A recurring seed is hashed with its occurrence number for the first search and without it for
# the second. All other seeds are used in both searches.
_BOTH_SEARCHES, _FIRST_SEARCH, _SECOND_SEARCH = range(3)

_POSITION_BITS = 16
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SPAN_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("crc32", "<u4"),
        ("high", "<u2"),
        ("search", "u1"),
        ("further", "<u2"),
    ]
)
_REPEAT_DTYPE = np.dtype(
    [
        ("at", "<u4"),
        ("search", "u1"),
        ("source", "<i8"),
        ("crc32", "<u4"),
        ("shift", "<i4"),
    ]
)

_BLOCKS_SCHEMA = "range int, is_repeat boolean, stretches binary, seeds binary"
_RUN_FIELDS = [
    "at",
    "n_seeds",
    "source",
    "source_crc32",
    "source_at",
    "seed",
    "previous",
]
_RUNS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _RUN_FIELDS)}>>"


def find_shared_runs(
    texts_df: DataFrame, rule: PassageRule, text_bytes: int
) -> DataFrame:
    """Find each document's runs of seeds that occur earlier in the corpus.

    ``numbered`` distinguishes recurring seeds by occurrence number, while ``plain`` does not. Both
    list runs of ``n_seeds`` starting at word ``at``, whose first occurrences are consecutive in
    ``source`` from ``source_at``. Seed ids in a run are consecutive, starting at ``seed``.
    ``previous`` is the id of the seed before the run, or -1 if that seed is new to the corpus.
    """
    n_ranges = max(
        text_bytes // _RANGE_BYTES, get_shuffle_partitions(texts_df.sparkSession)
    )
    return (
        texts_df.select(*DOCUMENT_KEYS, "text")
        .mapInArrow(partial(_pack_seed_blocks, rule, n_ranges), _BLOCKS_SCHEMA)
        .repartition(n_ranges, "range")
        .sortWithinPartitions("range", "is_repeat")
        .mapInArrow(_find_repeats, "doc long, text_crc32 long, repeats binary")
        .repartition(n_ranges, *DOCUMENT_KEYS)
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.collect_set("repeats").alias("repeats"))
        .mapInArrow(
            _merge_repeats,
            f"doc long, text_crc32 long, numbered {_RUNS_SCHEMA}, plain {_RUNS_SCHEMA}",
        )
    )


def _pack_seed_blocks(
    rule: PassageRule, n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch slice into a block of new seeds and a block of repeats per hash range."""
    for batch in slice_batches(batches):
        batch = batch.sort_by([(name, "ascending") for name in DOCUMENT_KEYS])
        doc, crc32 = (batch[name].fill_null(0).to_numpy() for name in DOCUMENT_KEYS)
        is_distinct = run_starts(doc) | run_starts(crc32)
        text_idx, pos, seeds, search = _extract_seeds(batch["text"], is_distinct, rule)
        block = (
            2 * (seeds.astype(np.uint32) % np.uint32(n_ranges))
            + pd.Index(seeds).duplicated()
        )
        order = np.argsort(
            block.astype(np.min_scalar_type(2 * n_ranges)), kind="stable"
        )
        block, text_idx, pos, search = (
            column[order] for column in (block, text_idx, pos, search)
        )
        packed = seeds[order] >> _POSITION_BITS << _POSITION_BITS | pos.astype(
            np.uint16
        )

        high_bits = pos >> _POSITION_BITS
        is_block_start = run_starts(block)
        starts = np.flatnonzero(
            is_block_start
            | run_starts(text_idx)
            | run_starts(high_bits)
            | run_starts(search)
        )
        n_extra = np.diff(starts, append=len(pos)) - 1
        fields = [
            doc[text_idx[starts]],
            crc32[text_idx[starts]],
            high_bits[starts],
            search[starts],
            n_extra,
        ]
        bounds = np.append(np.flatnonzero(is_block_start), len(pos))
        yield pa.record_batch(
            {
                "range": (block[is_block_start] // 2).astype(np.int32),
                "is_repeat": block[is_block_start] % 2 == 1,
                "stretches": _to_records(
                    fields, _SPAN_DTYPE, np.searchsorted(starts, bounds)
                ),
                "seeds": to_binary(packed, bounds),
            }
        )


def _extract_seeds(
    texts: pa.Array, text_mask: np.ndarray, rule: PassageRule
) -> list[np.ndarray]:
    """Return the text index, position, hash and search tag of each seed.

    Texts that are masked out or too short to contain a passage are skipped.
    """
    words = split_words(texts)
    hashes, bounds = words.shingles(rule.seed_words)
    text_idx = bounds_to_row_indices(bounds)
    eligible = np.flatnonzero(
        (text_mask & (words.counts >= rule.least_shared(1)))[text_idx]
    )
    repeated = eligible[pd.Index(hashes[eligible]).duplicated(keep=False)]
    ordinal = _number_recurrences(
        hashes[repeated], repeated + text_idx[repeated] * rule.min_words, rule.min_words
    )
    repeated = repeated[ordinal > 0]
    ordinal = ordinal[ordinal > 0].astype(np.uint64)
    search = np.full(len(hashes), _BOTH_SEARCHES, np.uint8)
    search[repeated] = _SECOND_SEARCH
    seed_idx = np.concatenate([eligible, repeated])
    return [
        text_idx[seed_idx],
        seed_idx - bounds[text_idx[seed_idx]],
        np.concatenate([hashes[eligible], mix64(hashes[repeated] + ordinal)]),
        np.concatenate(
            [search[eligible], np.full(len(repeated), _FIRST_SEARCH, np.uint8)]
        ),
    ]


def _number_recurrences(
    seeds: np.ndarray, positions: np.ndarray, reset_gap: int
) -> np.ndarray:
    """Number each seed's occurrences from 0, restarting after a gap of ``reset_gap`` or more words.

    Two repetitive spans such as "la la la" then match along one diagonal, not at every offset.
    """
    order = np.argsort(seeds, kind="stable")
    is_start = run_starts(seeds[order]) | (
        np.diff(positions[order], prepend=0) >= reset_gap
    )
    rank = np.arange(len(seeds))
    ordinal = np.empty(len(seeds), np.int64)
    ordinal[order] = rank - np.maximum.accumulate(np.where(is_start, rank, 0))
    return ordinal


class _Seeds(NamedTuple):
    """Seeds in one hash range.

    Each entry in ``places`` packs an index into ``stretches`` above the seed's low position bits.
    """

    stretches: np.ndarray
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def unpack(cls, blocks: pa.RecordBatch) -> "_Seeds":
        packed = from_binary(blocks["seeds"])[0].view(np.int64)
        spans = from_binary(blocks["stretches"])[0].view(_SPAN_DTYPE)
        order = np.lexsort([spans[name] for name in ("high", "crc32", "doc")])
        span_idx = np.repeat(np.argsort(order), spans["further"].astype(np.int64) + 1)
        locations = span_idx << _POSITION_BITS | packed & _POSITION_MASK
        return cls(spans.take(order), packed >> _POSITION_BITS, locations)

    def split(self) -> tuple["_Seeds", "_Seeds"]:
        """Split into the first occurrence of each hash and the repeats, both sorted by hash."""
        order = np.argsort(self.hashes)
        hashes = self.hashes[order]
        locations = self.places[order]
        is_start = run_starts(hashes)
        first_locations = np.minimum.reduceat(locations, np.flatnonzero(is_start))
        is_repeat = locations != first_locations[np.cumsum(is_start) - 1]
        return (
            _Seeds(self.stretches, hashes[is_start], first_locations),
            _Seeds(self.stretches, hashes[is_repeat], locations[is_repeat]),
        )

    def located(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the span and word position of the seeds at ``indices``."""
        locations = self.places[indices]
        spans = self.stretches.take(locations >> _POSITION_BITS)
        return (
            spans,
            spans["high"].astype(np.int64) << _POSITION_BITS
            | locations & _POSITION_MASK,
        )

    def repeats_of(self, first_seen: "_Seeds") -> pa.RecordBatch:
        """Look up each seed's first occurrence and group the results by document."""
        order = np.argsort(self.places)
        target, pos = self.located(order)
        source, source_pos = first_seen.located(
            np.searchsorted(first_seen.hashes, self.hashes)[order]
        )
        fields = [
            pos,
            target["search"],
            source["doc"],
            source["crc32"],
            source_pos - pos,
        ]
        doc_starts = np.flatnonzero(
            run_starts(target["doc"]) | run_starts(target["crc32"])
        )
        return pa.record_batch(
            {
                "doc": target["doc"][doc_starts],
                "text_crc32": target["crc32"][doc_starts].astype(np.int64),
                "repeats": _to_records(
                    fields, _REPEAT_DTYPE, np.append(doc_starts, len(pos))
                ),
            }
        )


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the repeats in each hash range. A range's blocks of new seeds must come first."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("range", "is_repeat")
            )
            starts = np.flatnonzero(np.logical_or(*map(run_starts, keys))).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    def get_group_key(chunk: pa.RecordBatch) -> tuple[int, bool]:
        return chunk["range"][0].as_py(), chunk["is_repeat"][0].as_py()

    for (_, is_repeat), blocks in groupby(split_by_key(), get_group_key):
        if not is_repeat:
            first_seen, repeats = _Seeds.unpack(pa.concat_batches(list(blocks))).split()
            yield repeats.repeats_of(first_seen)
        else:
            yield from (_Seeds.unpack(chunk).repeats_of(first_seen) for chunk in blocks)


def _merge_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeats into runs for each of the two searches."""
    for batch in filter(len, batches):
        data, offsets = from_binary(batch["repeats"].flatten())
        offsets = offsets[counts_to_bounds(batch["repeats"].value_lengths().to_numpy())]
        for chunk in split_by_size(np.diff(offsets), _MERGE_BYTES):
            bounds = offsets[chunk.start : chunk.stop + 1]
            repeats = data[bounds[0] : bounds[-1]].view(_REPEAT_DTYPE)
            locations = (
                bounds_to_row_indices((bounds - bounds[0]) // _REPEAT_DTYPE.itemsize)
                << 32
                | repeats["at"]
            )
            order = np.argsort(locations)
            rows = batch[chunk].select(DOCUMENT_KEYS)
            for name, excluded_search in (
                ("numbered", _SECOND_SEARCH),
                ("plain", _FIRST_SEARCH),
            ):
                indices = order[repeats["search"][order] != excluded_search]
                indices = indices[run_starts(locations[indices])]
                rows = rows.append_column(
                    name,
                    _build_runs(locations[indices], repeats.take(indices), len(rows)),
                )
            yield rows


def _build_runs(
    locations: np.ndarray, repeats: np.ndarray, n_rows: int
) -> pa.ListArray:
    is_new_alignment = np.any(
        [run_starts(repeats[name]) for name in ("source", "crc32", "shift")], axis=0
    )
    starts = np.flatnonzero(
        is_new_alignment | run_starts(locations - np.arange(len(locations)))
    )
    n_seeds = np.diff(starts, append=len(locations))
    pos, source, crc32, shift = (
        repeats[name][starts].astype(np.int64)
        for name in ("at", "source", "crc32", "shift")
    )
    # Reserve two bits so that a document's seed ids stay positive and cannot overflow.
    base_id = mix64(mix64(source.view(np.uint64)) + crc32.view(np.uint64)) >> 2
    seed_id = base_id.view(np.int64) + pos + shift
    locations = locations[starts]
    prev_id = np.where(
        np.roll(locations + n_seeds, 1) == locations,
        np.roll(seed_id + n_seeds - 1, 1),
        -1,
    )
    fields = [pos, n_seeds, source, crc32, pos + shift, seed_id, prev_id]
    bounds = np.searchsorted(locations >> 32, np.arange(n_rows + 1))
    return to_lists(pa.StructArray.from_arrays(fields, _RUN_FIELDS), bounds)


def _to_records(
    fields: list[np.ndarray], dtype: np.dtype, bounds: np.ndarray
) -> pa.BinaryArray:
    records = np.empty(len(fields[0]), dtype)
    for name, field in zip(dtype.names, fields):
        records[name] = field
    return to_binary(records.view(np.uint8), bounds * dtype.itemsize)
