"""Select an earlier occurrence of each seed whose context forms a repeated passage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from peakwatch.llm.arrays import from_binary, concat_ranges, run_starts
from peakwatch.llm.chaining import EXTENSION_BATCH_SIZE, PassageRule

SOURCES_SCHEMA = (
    "doc long, text_crc32 long, at long, "
    "source long, source_crc32 long, source_at long, n_words long"
)

# Candidate sources buffered at once, which limits the size of intermediate arrays.
_MAX_CANDIDATES = 1 << 15

# Below this many sources, aligning them directly is cheaper than prefiltering by word pairs.
_MIN_SIZE_TO_FILTER = 4

# Build a word-pair index for seeds with at least this many candidate occurrences.
_MIN_SIZE_TO_INDEX = 128


def choose_sources(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select the best source for each unresolved seed that lies in a passage.

    Input rows are occurrences with their ``context``, sorted by ``seed`` and location. The best
    source matches the most of the seed's ``n_open`` words, with ties going to the earliest. A seed
    that ``follows`` another unresolved seed skips sources that match both, as the preceding seed
    covers them. Prefiltering only drops sources with too few shared word pairs to form a passage.
    """
    names = [field.split()[0] for field in SOURCES_SCHEMA.split(",")]
    flank_indices = rule.flank_places(rule.reach, rule.reach + rule.seed_words)
    for rows in _rebatch_by_seed(batches):
        context = np.concatenate(
            [from_binary(chunk)[0] for chunk in rows["context"].chunks]
        )
        flanks = (
            context.view(np.uint32).reshape(len(rows), -1).take(flank_indices, axis=1)
        )
        *location_cols, n_open = (
            rows[name].to_numpy() for name in ("doc", "text_crc32", "at", "n_open")
        )
        for target, source in _batch_candidates(
            _find_candidates(rule, rows, flanks[..., rule.band :])
        ):
            *sides, n_words = _select_best_sources(
                rule, flanks, target, source, n_open[target]
            )
            locations = [column[side] for side in sides for column in location_cols]
            yield pa.record_batch([*locations, n_words], names=names)


def _find_candidates(
    rule: PassageRule, rows: pa.Table, flanks: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each unresolved row with the earlier rows that share enough context word pairs."""
    min_pairs = rule.least_shared(2) - rule.seed_words + 1
    pair_lookup = np.zeros(1 << 16, bool)
    seed, doc, crc32, n_open, follows = (
        rows[name].to_numpy()
        for name in ("seed", "doc", "text_crc32", "n_open", "follows")
    )
    pairs = _hash_word_pairs(flanks)
    prev_word = flanks[:, 0, 0].copy()
    index = None
    seed_start = _run_start_indices(run_starts(seed))
    doc_start = _run_start_indices(
        run_starts(seed) | run_starts(doc) | run_starts(crc32)
    )
    # Inside boilerplate, all earlier occurrences have the same preceding word.
    is_interior = (follows > 0) & (
        _run_start_indices(run_starts(seed) | run_starts(prev_word)) == seed_start
    )
    for target in np.flatnonzero(
        (n_open > 0) & (doc_start > seed_start) & ~is_interior
    ).tolist():
        sources = np.arange(seed_start[target], doc_start[target])
        if follows[target]:
            sources = sources[
                prev_word[seed_start[target] : doc_start[target]] != prev_word[target]
            ]
        if len(sources) >= _MIN_SIZE_TO_INDEX:
            if index is None or index.first != seed_start[target]:
                index = _PairIndex(
                    pairs,
                    seed_start[target],
                    np.searchsorted(seed, seed[target], "right"),
                )
            sources = index.sharing(pairs[target], min_pairs, sources)
        if len(sources) >= _MIN_SIZE_TO_FILTER:
            pair_lookup[pairs[target]] = pairs[target] != 0
            is_shared = pair_lookup.take(pairs[sources])
            pair_lookup[pairs[target]] = False
            has_min_pairs = is_shared.sum(axis=1, dtype=np.int32) >= min_pairs
            if len(sources := sources[has_min_pairs]) >= _MIN_SIZE_TO_FILTER:
                sources = sources[
                    _count_reachable_pairs(rule, is_shared[has_min_pairs]) >= min_pairs
                ]
        if len(sources):
            yield target, sources


def _batch_candidates(
    candidates: Iterator[tuple[int, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch candidates into parallel arrays of target and source row indices."""
    while True:
        buffer, n_buffered = {}, 0
        for target, sources in candidates:
            buffer[target], n_buffered = sources, n_buffered + len(sources)
            if n_buffered >= _MAX_CANDIDATES:
                break
        if not buffer:
            return
        yield np.repeat(list(buffer), list(map(len, buffer.values()))), np.concatenate(
            [*buffer.values()]
        )


class _PairIndex:
    """Inverted index from context word pairs to the rows in ``[first, end)``."""

    def __init__(self, pairs: np.ndarray, first: int, end: int):
        row, column = np.nonzero(pairs[first:end])
        entries = np.sort(pairs[first + row, column].astype(np.int64) << 32 | row)
        entries = entries[run_starts(entries)]
        self.first = first
        self._n_rows = end - first
        self._rows = entries & 0xFFFFFFFF
        self._bounds = np.searchsorted(entries, np.arange((1 << 16) + 1) << 32)

    def sharing(
        self, pairs: np.ndarray, min_pairs: int, sources: np.ndarray
    ) -> np.ndarray:
        """Return the sources that may share at least ``min_pairs`` pairs, with no false negatives.

        Common pairs, such as those in boilerplate, are assumed to be shared and are not looked up.
        """
        pairs, freqs = np.unique(pairs[pairs != 0].astype(np.int64), return_counts=True)
        starts = self._bounds[pairs]
        sizes = self._bounds[pairs + 1] - self._bounds[pairs]
        order = np.argsort(-sizes)
        is_common = (16 * sizes[order] > self._n_rows) & (
            freqs[order].cumsum() <= min_pairs - 2
        )
        rare = order[~is_common]
        rows = self._rows[concat_ranges(starts[rare], sizes[rare])]
        counts = np.bincount(rows, np.repeat(freqs[rare], sizes[rare]), self._n_rows)
        return sources[
            counts[sources - self.first] + freqs[order[is_common]].sum() >= min_pairs
        ]


def _select_best_sources(
    rule: PassageRule,
    flanks: np.ndarray,
    target: np.ndarray,
    source: np.ndarray,
    n_open: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the target rows that lie in a passage, their best sources and matched word counts.

    Counts are capped at ``n_open``. Every row tries its best candidate first, and unmatched rows
    try twice as many candidates in each following round.
    """
    after_seed = slice(rule.band, rule.band + rule.min_words)
    is_mismatch = flanks[target, 1, after_seed] != flanks[source, 1, after_seed]
    is_mismatch[:, -1] = True
    n_words = np.minimum(rule.seed_words + is_mismatch.argmax(axis=1), n_open)
    order = np.lexsort((-n_words, target))
    rank = np.arange(len(target)) - _run_start_indices(run_starts(target))
    is_match = np.zeros(len(target), bool)
    has_source = np.zeros(len(flanks), bool)
    for round_idx in range(int(rank.max() + 1).bit_length()):
        candidates = order[((rank + 1) >> round_idx == 1) & ~has_source[target]]
        for start in range(0, len(candidates), EXTENSION_BATCH_SIZE):
            batch = candidates[start : start + EXTENSION_BATCH_SIZE]
            is_match[batch] = rule.holds(flanks[target[batch]], flanks[source[batch]])
        has_source[target[is_match]] = True
    matches = order[is_match[order]]
    best = matches[run_starts(target[matches])]
    return target[best], source[best], n_words[best]


def _count_reachable_pairs(rule: PassageRule, is_shared: np.ndarray) -> np.ndarray:
    """Return an upper bound per source on the shared word pairs in a passage around the seed.

    An edit breaks two pairs, so the minimum identity limits the misses allowed per shared pair.
    """
    miss_cost = np.float32(0.5 / (1 - rule.min_identity) - 1)
    hits = is_shared.reshape(len(is_shared), 2, -1).cumsum(
        axis=2, dtype=np.min_scalar_type(rule.reach)
    )
    score = (1 + miss_cost) * hits - miss_cost * np.arange(
        1, rule.reach + 1, dtype=np.float32
    )
    other_flank_max = score.max(axis=2, keepdims=True, initial=0)[:, ::-1]
    return (
        (hits * (score > -0.01 - rule.seed_words - other_flank_max))
        .max(axis=2)
        .sum(axis=1)
    )


def _hash_word_pairs(flanks: np.ndarray) -> np.ndarray:
    """Hash each word and its neighbour towards the seed to 16 bits; 0 is reserved for padding."""
    pairs = flanks.astype(np.uint16)
    pairs[..., 1:] += pairs[..., :-1] * np.uint16(40503)
    return (np.maximum(pairs, 1) * (flanks != 0)).reshape(len(flanks), -1)


def _run_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return the index at which each row's run starts."""
    return np.flatnonzero(is_start)[np.cumsum(is_start) - 1]


def _rebatch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no seed is split across tables."""
    buffer = []
    for batch in filter(len, batches):
        seed = batch["seed"].to_numpy()
        if last_seed_start := int(np.searchsorted(seed, seed[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_seed_start]])
            buffer = []
        buffer.append(batch[last_seed_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
