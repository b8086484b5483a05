"""Pack documents into training sequences so that similar documents are adjacent.

Each document's token counts are feature-hashed and randomly projected to a low-dimensional point.
Documents are sorted along a Hilbert curve through that space, which preserves locality, then
concatenated and split into sequences.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.functions.numeric import integer_divide
from peakwatch.llm.arrays import (
    from_binary,
    slice_batches,
    bounds_to_row_indices,
    to_binary,
    to_lists,
)
from peakwatch.llm.frames import (
    materialize_with_row_ids,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from peakwatch.llm.tokens import TextEncoder

_KEY_BITS = 62
_HASH_SLOTS = 1 << 16


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    sequence_length: int = 2048,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Split documents into chunks that fill sequences 0, 1, 2, ... in Hilbert curve order.

    A chunk's ``token_ids`` holds ``length`` of its document's ``doc_tokens`` tokens, beginning at
    ``start``. It is placed at ``offset`` in ``sequence_id``. Only the last sequence can be partial.

    Null or empty text encodes to just the end token, and a long text spans multiple sequences.
    Every row is packed, including duplicates. Ties on the curve key are broken by ``doc_id`` (nulls
    first), then by text hash, so the result does not depend on partitioning. Other columns are
    ignored regardless of their names. Empty input produces no chunks.
    """
    require_positive(sequence_length=sequence_length)
    require_between(2, 16, dimensions=dimensions)
    id_type = np.dtype("<u2" if encoder.n_ids <= 1 << 16 else "<u4")
    encoded = materialize_with_row_ids(
        _encode_with_curve_keys(docs, encoder, id_type, dimensions, seed)
    )
    sort_keys = ["curve_key", "doc_id", "text_hash", "row_id"]
    positions = with_exclusive_prefix_sum(
        encoded.select(*sort_keys, "doc_tokens"),
        "position",
        F.col("doc_tokens"),
        sort_keys,
    )
    joined = encoded.join(
        positions.select("row_id", "position").hint("shuffle_hash"), "row_id"
    )

    doc_start = F.col("position")
    doc_end = F.col("position") + F.col("doc_tokens")
    sequence_ids = F.sequence(
        integer_divide(doc_start, sequence_length),
        integer_divide(doc_end - 1, sequence_length),
    )
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest(doc_start, sequence_start)
    start = chunk_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - chunk_start
    id_size = id_type.itemsize
    id_bytes = F.substring(
        "ids", (start * id_size + 1).cast("int"), (length * id_size).cast("int")
    )
    return joined.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
        "curve_key",
        _unpack_token_ids(id_bytes, id_type).alias("token_ids"),
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and its chunks' ``doc_ids`` and ``offsets``.

    A short sequence is padded to full length, unless its ``n_tokens`` is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").cast("int").alias("n_tokens")
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    padding = F.array_repeat(F.lit(pad_id), pad_length)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(F.flatten("parts.token_ids"), padding).alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of grid coordinates, all less than ``2 ** bits``.

    Based on Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = coords.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((keys ^ (axis >> level)) & 1)
    return keys


def _encode_with_curve_keys(
    docs: DataFrame, encoder: TextEncoder, id_type: np.dtype, dimensions: int, seed: int
) -> DataFrame:
    bits = _KEY_BITS // dimensions

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection = np.random.default_rng(seed).standard_normal(
            (dimensions, _HASH_SLOTS)
        )
        for batch in slice_batches(batches):
            ids, bounds = encoder.encode(batch["text"])
            # A logistic approximation of the normal CDF makes the coordinates nearly uniform.
            unit_coords = 1 / (1 + np.exp(-1.702 * _project(ids, bounds, projection)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "curve_key": hilbert_keys(unit_coords * ((1 << bits) - 1), bits),
                    "doc_tokens": np.diff(bounds),
                    "ids": to_binary(ids.astype(id_type), bounds),
                }
            )

    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return docs.select(F.col("doc_id").cast("long"), "text", text_hash).mapInArrow(
        encode_batches,
        "doc_id long, text_hash long, curve_key long, doc_tokens long, ids binary",
    )


def _project(ids: np.ndarray, bounds: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project each document's unit vector of square-root token frequencies.

    The square root down-weights common tokens.
    """
    doc_slot_keys, counts = np.unique(
        bounds_to_row_indices(bounds) * _HASH_SLOTS + ids % _HASH_SLOTS,
        return_counts=True,
    )
    doc_starts = np.searchsorted(
        doc_slot_keys, np.arange(len(bounds) - 1) * _HASH_SLOTS
    )
    slots = doc_slot_keys % _HASH_SLOTS
    weights = np.sqrt(counts)
    sums = [np.add.reduceat(axis[slots] * weights, doc_starts) for axis in projection]
    return np.array(sums) / np.sqrt(np.diff(bounds))


def _unpack_token_ids(id_bytes: Column, id_type: np.dtype) -> Column:
    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        data, bounds = from_binary(packed)
        return to_lists(data.view(id_type).astype(np.int32), bounds // id_type.itemsize)

    return unpack(id_bytes)
