"""Collinear chaining and alignment of the matches between two documents."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Sentinel length for an extension that has no valid passage endpoint.
_UNREACHABLE = -(1 << 40)

# Number of anchors (aligned spans) extended per batch. Bounds the size of the working arrays.
EXTENSION_BATCH_SIZE = 256


class Match(NamedTuple):
    """A document span and the source span that it matches, as word offsets."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class PassageRule:
    """Length and identity thresholds for a passage, and the source overlap that they guarantee."""

    min_words: int
    min_identity: float

    @property
    def reach(self) -> int:
        """The extension limit in words; a passage at least this long contains a shorter one."""
        return 2 * self.min_words

    @cached_property
    def band(self) -> int:
        """The most edits an extension needs, which bounds its offset from the anchor's diagonal."""
        return int(self.max_edits(self.reach))

    @cached_property
    def seed_words(self) -> int:
        """The longest exact match guaranteed in every passage, regardless of edit positions."""
        lengths = np.arange(self.min_words, self.reach + 1)
        return int((lengths // (self.max_edits(lengths) + 1)).min())

    def max_edits(self, n_words: np.ndarray | int) -> np.ndarray:
        """Return the edits allowed in ``n_words`` words; epsilon avoids losing one to rounding."""
        return np.floor(n_words * (1 - self.min_identity) + 1e-9).astype(np.int64)

    def least_words(self, n_edits: np.ndarray) -> np.ndarray:
        """Return the minimum passage length that allows ``n_edits`` edits."""
        required_words = np.ceil((n_edits - 1e-9) / (1 - self.min_identity))
        return np.maximum(required_words, self.min_words).astype(np.int32)

    def least_shared(self, size: int) -> int:
        """Return the minimum number of ``size``-word n-grams that a passage shares with its source.

        Each edit invalidates up to ``size`` n-grams.
        """
        lengths = np.arange(self.min_words, self.reach + 1)
        return int((lengths - size + 1 - size * self.max_edits(lengths)).min())

    def may_hold(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return whether each of the sorted spans of matching seeds could be part of a passage.

        A seed between spans occurs in no source, so it must contain an edit. Placing each edit as
        late as possible gives an upper bound on how far a passage extends for a given edit count.
        """
        edits = np.arange(self.band + 1)

        def get_max_extensions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            max_ends = [ends]
            for _ in edits[1:]:
                pos = max_ends[-1] + self.seed_words
                max_ends.append(
                    np.maximum(pos, ends[np.searchsorted(starts, pos, "right") - 1])
                )
            return np.minimum(np.array(max_ends) - ends, self.reach).astype(np.int32)

        right = get_max_extensions(starts, ends)
        left = get_max_extensions(-ends[::-1], -starts[::-1])[:, ::-1]
        right += (ends - starts + self.seed_words - 1).astype(np.int32)
        is_candidate = np.zeros(len(starts), bool)
        for left_edits in edits:
            is_candidate |= (
                right + left[left_edits]
                >= self.least_words(left_edits + edits)[:, None]
            ).any(axis=0)
        return is_candidate

    def flank_places(self, start: int, end: int) -> np.ndarray:
        """Return the word positions of an anchor's left and right flanks, ordered outwards.

        Each flank starts ``band`` words inside the anchor, because an extension may end on a source
        word that far in. For example, six copies of a line form a passage against five only if the
        extra copy is inserted before the source's last word.
        """
        offsets = np.arange(-self.band, self.reach)
        return np.stack([start - 1 - offsets, end + offsets])

    def holds(self, doc_flanks: np.ndarray, source_flanks: np.ndarray) -> np.ndarray:
        """Check whether ``extend`` would find a passage around each seed, at much lower cost."""
        max_extensions = np.array(
            [
                match_end.max(axis=0)
                for _, match_end in self._fronts(doc_flanks, source_flanks)
            ]
        )
        left, right = (max_extensions[:, side::2].astype(np.int32) for side in range(2))
        edits = np.arange(self.band + 1)
        required_words = self.least_words(edits[:, None] + edits) - self.seed_words
        return (left[:, None] + right >= required_words[:, :, None]).any(axis=(0, 1))

    def extend(
        self,
        doc_flanks: np.ndarray,
        source_flanks: np.ndarray,
        lengths: np.ndarray,
        edits: np.ndarray,
    ) -> np.ndarray:
        """Extend each aligned anchor, given its length and edit count, to the longest passage.

        ``doc_flanks`` and ``source_flanks`` hold the word hashes at the anchors' ``flank_places``,
        zero-padded beyond the text. Each result row holds the left extension lengths in the
        document and the source, the right extension lengths, and the total edit count. The edit
        count is -1 if there is no passage.

        To avoid extending into unrelated text, a strict endpoint is preferred: one that follows a
        full seed, or where at most half of the words in any suffix are edits. If that makes the
        passage too short, it may end on any matching word, using as few edits as possible.
        """
        strict_ends, relaxed_ends = self._ends(doc_flanks, source_flanks)
        left_edits, right_edits = np.divmod(
            np.arange((self.band + 1) ** 2), self.band + 1
        )
        n_edits = edits[:, None] + left_edits + right_edits
        row = np.arange(len(source_flanks))
        required_words = self.least_words(n_edits)

        def select_best(
            ends: tuple[np.ndarray, np.ndarray], edit_cost: float
        ) -> np.ndarray:
            (left, right), (source_left, source_right) = (
                side.swapaxes(0, 1) for side in ends
            )
            n_words = lengths[:, None] + left[:, left_edits] + right[:, right_edits]
            is_valid = n_words >= required_words
            best = np.where(is_valid, n_words - edit_cost * n_edits, -np.inf).argmax(
                axis=1
            )
            left_index = (row, left_edits[best])
            right_index = (row, right_edits[best])
            added_words = [
                left[left_index],
                source_left[left_index],
                right[right_index],
                source_right[right_index],
            ]
            return np.column_stack(
                [*added_words, np.where(is_valid[row, best], n_edits[row, best], -1)]
            )

        extensions = select_best(strict_ends, edit_cost=1 / self.reach)
        if (extensions[:, -1] >= 0).all():
            return extensions
        return np.where(
            extensions[:, -1:] >= 0,
            extensions,
            select_best(relaxed_ends, edit_cost=2 * self.reach),
        )

    def _ends(
        self, doc_flanks: np.ndarray, source_flanks: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the maximum extension in each document, indexed by anchor, flank and edit count.

        The first pair uses strict endpoints and the second relaxed endpoints (any matching word).
        """
        n_flanks = 2 * len(source_flanks)
        ends = np.empty((2, self.band + 1, n_flanks), np.int64)
        shifts, best_score = np.empty_like(ends), 0
        for edits, (edit_end, match_end) in enumerate(
            self._fronts(doc_flanks, source_flanks)
        ):
            wavefront = np.maximum(edit_end, match_end)
            scores = wavefront - 2 * edits
            best_score = np.maximum(scores.max(axis=0), best_score)
            is_strict = (scores == best_score) | (
                wavefront - edit_end >= self.seed_words
            )
            is_relaxed = (match_end > 0) | (edits == 0)
            candidates = np.stack(
                [
                    np.where(is_strict, wavefront, -1),
                    np.where(is_relaxed, match_end, -1),
                ]
            )
            ends[:, edits], shifts[:, edits] = (
                candidates.max(axis=1),
                candidates.argmax(axis=1) - edits,
            )
        shape = (2, len(source_flanks), 2, self.band + 1)
        ends, shifts = (table.swapaxes(1, 2).reshape(shape) for table in (ends, shifts))
        return list(zip(np.where(ends < 0, _UNREACHABLE, ends), ends + shifts))

    def _fronts(
        self, doc_flanks: np.ndarray, source_flanks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the furthest-reaching alignment per diagonal and flank, for 0 to ``band`` edits.

        Each wavefront is given as the word offsets after the last edit and after the last match.
        """
        match_ends = self._match_ends(doc_flanks, source_flanks)
        _, n_diagonals, n_flanks = match_ends.shape
        cells = np.arange(n_diagonals * n_flanks).reshape(n_diagonals, n_flanks)
        wavefront = np.full((n_diagonals + 2, n_flanks), -1, match_ends.dtype)
        for edits in range(self.band + 1):
            low = self.band - edits + 1
            high = self.band + edits + 2
            next_pos = (
                np.maximum(wavefront[low:high], wavefront[low + 1 : high + 1]) + 1
            )
            edit_end = np.maximum(next_pos, wavefront[low - 1 : high - 1])
            edit_end -= edit_end > self.reach
            match_end = match_ends.take(
                edit_end * np.int64(cells.size) + cells[low - 1 : high - 1]
            )
            np.maximum(edit_end, match_end, out=wavefront[low:high])
            yield edit_end, match_end

    def _match_ends(
        self, doc_flanks: np.ndarray, source_flanks: np.ndarray
    ) -> np.ndarray:
        """Return the end of the last exact match that starts at or before each word position.

        The result is indexed by word position, diagonal and flank.
        """
        band = self.band
        reach = self.reach
        n_flanks = 2 * len(source_flanks)
        source_words = np.zeros((reach + 2 * band, n_flanks), source_flanks.dtype)
        source_words[: band + reach] = source_flanks.reshape(n_flanks, -1).T
        doc_words = doc_flanks[..., band:].reshape(n_flanks, -1).T.copy()
        # Use a different padding value so that positions beyond both texts never match.
        doc_words[doc_words == 0] = np.iinfo(doc_words.dtype).max
        windows = sliding_window_view(source_words, 2 * band + 1, axis=0).swapaxes(1, 2)
        is_match = np.equal(windows, doc_words[:, None], order="C").view(np.int8)
        ends = np.zeros(
            (reach + 1, *is_match.shape[1:]), np.min_scalar_type(-reach - 2)
        )
        for pos in range(reach):
            np.maximum(
                ends[pos], is_match[pos] * ends.dtype.type(pos + 1), out=ends[pos + 1]
            )
        for pos in reversed(range(reach)):
            np.maximum(ends[pos], is_match[pos] * ends[pos + 1], out=ends[pos])
        return ends


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, index) entries, with 1-based ranks."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._tree = [self.NOTHING] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        while rank < len(self._tree):
            self._tree[rank] = max(self._tree[rank], entry)
            rank += rank & -rank

    def best(self, rank: int) -> tuple[float, int]:
        best = self.NOTHING
        while rank:
            best = max(best, self._tree[rank])
            rank -= rank & -rank
        return best


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float
) -> list[list[Match]]:
    """Group the matches into chains that are ordered in both documents, best chain first.

    A chain's score is its number of matched words minus ``gap_cost`` per word skipped in either
    document. The cost separates into a term for each end of the gap, so a sweep over the document
    and a Fenwick tree over the source find each match's best predecessor in logarithmic time.
    """
    matches = sorted(matches)
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = _MaxFenwickTree(len(source_ends))
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            _, end, _, source_end = matches[index]
            adjusted_score = scores[index] + gap_cost * (end + source_end)
            tree.offer(bisect_right(source_ends, source_end), (adjusted_score, index))
        adjusted_score, index = tree.best(bisect_right(source_ends, match.source_start))
        gain = adjusted_score - gap_cost * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    chains, unassigned = [], set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def select_non_redundant_chains(
    chains: Sequence[Sequence[Match]], max_gap: int
) -> list[int]:
    """Return the indices of a document's chains, excluding those covered by other chains.

    A chain covers its matches and any gaps of up to ``max_gap`` words; a wider gap may contain a
    passage from elsewhere. If several chains cover the same words, the first is kept.
    """
    spans = []
    for index, chain in enumerate(chains):
        start = chain[0].start
        for match, next_match in pairwise(chain):
            if next_match.start - match.end > max_gap:
                spans.append((start, match.end, index))
                start = next_match.start
        spans.append((start, chain[-1].end, index))
    selected, max_end = set(), 0
    for _, end, index in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > max_end:
            selected.add(index)
            max_end = end
    return sorted(selected)


def align_chains(
    documents: Sequence[np.ndarray],
    sources: Sequence[np.ndarray],
    chains: Sequence[Sequence[Match]],
    rule: PassageRule,
) -> Iterator[tuple[int, Match, int]]:
    """Align word hashes along each chain and yield (chain index, passage, edit count) tuples.

    The words between match endpoints are aligned, the chain is split where it has too many edits,
    and each segment is extended in both directions. Any match left uncovered is extended by itself.
    """
    covered = [np.zeros(len(words), bool) for words in documents]

    def has_uncovered_words(anchor: tuple[int, Match, int]) -> bool:
        index, match, _ = anchor
        return not covered[index][match.start : match.end].all()

    def get_flanks(words: np.ndarray, start: int, end: int) -> np.ndarray:
        positions = rule.flank_places(start, end)
        return words.take(positions, mode="clip") * (
            (positions >= 0) & (positions < len(words))
        )

    segments = dict.fromkeys(
        (index, Match(run_start[0], run_end[0], run_start[1], run_end[1]), edits)
        for index, (words, source, chain) in enumerate(zip(documents, sources, chains))
        for run_start, run_end, edits in _split_into_aligned_runs(
            words.tolist(), source.tolist(), chain, rule
        )
    )
    matches = (
        (index, match, 0) for index, chain in enumerate(chains) for match in chain
    )
    for anchors in (segments, (anchor for anchor in matches if anchor not in segments)):
        pending = filter(has_uncovered_words, anchors)
        while batch := list(islice(pending, EXTENSION_BATCH_SIZE)):
            doc_flanks = np.array(
                [get_flanks(documents[index], *match[:2]) for index, match, _ in batch]
            )
            source_flanks = np.array(
                [get_flanks(sources[index], *match[2:]) for index, match, _ in batch]
            )
            lengths_and_edits = np.transpose(
                [(match.end - match.start, edits) for _, match, edits in batch]
            )
            for anchor, extension in zip(
                batch,
                rule.extend(doc_flanks, source_flanks, *lengths_and_edits).tolist(),
            ):
                index, (start, end, source_start, source_end), _ = anchor
                left, source_left, right, source_right, edits = extension
                if edits >= 0 and has_uncovered_words(anchor):
                    covered[index][start - left : end + right] = True
                    source_span = source_start - source_left, source_end + source_right
                    yield index, Match(start - left, end + right, *source_span), edits


def _split_into_aligned_runs(
    words: list, source: list, chain: Sequence[Match], rule: PassageRule
):
    """Split the chain where it exceeds its edit budget or a gap needs over ``rule.band`` edits."""
    endpoints = [
        endpoint
        for match in chain
        for endpoint in (
            (match.start, match.source_start),
            (match.end, match.source_end),
        )
    ]
    run_start, edits = endpoints[0], 0
    for start, end in pairwise(endpoints):
        max_edits = min(rule.max_edits(end[0] - run_start[0]) - edits, rule.band)
        distance = _bounded_edit_distance(
            words[start[0] : end[0]], source[start[1] : end[1]], int(max_edits)
        )
        if distance is None:
            yield run_start, start, edits
            run_start, edits = end, 0
        else:
            edits += distance
    yield run_start, endpoints[-1], edits


def _bounded_edit_distance(left: list, right: list, max_edits: int) -> int | None:
    """Return the edit distance between two lists, or ``None`` if it exceeds ``max_edits``.

    For each edit count, find the furthest position in ``left`` on every diagonal (Ukkonen, 1985).
    """
    if left == right:
        return 0
    starts = {0: 0}
    for edits in range(max_edits + 1):
        wavefront = {}
        for diagonal, pos in starts.items():
            limit = min(len(left), len(right) - diagonal)
            while pos < limit and left[pos] == right[pos + diagonal]:
                pos += 1
            if limit >= max(-diagonal, 0):
                wavefront[diagonal] = min(pos, limit)
        if wavefront.get(len(right) - len(left)) == len(left):
            return edits
        starts = {}
        for diagonal, pos in wavefront.items():
            for shift, step in ((-1, 1), (0, 1), (1, 0)):
                starts[diagonal + shift] = max(
                    starts.get(diagonal + shift, 0), pos + step
                )
    return None
