"""Moving between Arrow columns and flat NumPy arrays inside tasks.

A list per row is held as all values in one array plus ``bounds``: row ``i`` owns
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once. Working arrays are some twenty times as large and should stay in cache.
SLICE_BYTES = 1 << 19


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """The bounds of consecutive lists of the given lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, in one array."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a list column without nulls."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), bounds - bounds[0]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """An Arrow binary column that holds the raw bytes of each row's values."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a text or binary column, with null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Cut rows into consecutive spans that exceed the budget by no more than their last row."""
    cuts = np.flatnonzero(run_starts(counts_to_bounds(sizes)[:-1] // budget))
    return [slice(*span) for span in pairwise([*cuts.tolist(), len(sizes)])]


def split_texts_by_size(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Spans of whole texts of about ``max_bytes`` each."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of ``text``, which bounds a task's memory."""
    for batch in batches:
        for span in split_texts_by_size(batch["text"], max_bytes):
            yield batch[span]


def map_slices(
    function: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    max_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply a function with one result per text, slice by slice."""
    return pa.concat_arrays(
        [function(texts[span]) for span in split_texts_by_size(texts, max_bytes)]
    )
