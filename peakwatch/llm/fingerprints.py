"""FracMinHash document sketches (Irber et al., 2022).

A sketch retains every shingle hash in a fixed lowest fraction of the hash range, so its size grows
with the text and all sketches sample the same shingles. This makes texts of very different lengths
comparable, and the sketch of several texts is the union of their individual sketches.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.functions.numeric import ColumnOrName
from peakwatch.llm.arrays import map_slices, run_starts, to_lists
from peakwatch.llm.words import split_words
from peakwatch.sources.workspace import materialize


def sketch(
    text: ColumnOrName, fraction: float = 1 / 8, shingle_words: int = 5
) -> Column:
    """Return the distinct sampled shingle hashes of a text in ascending order.

    A text shorter than one shingle is treated as a single shingle. Null texts and texts without
    words have empty sketches. The result depends only on the full, untruncated text, so identical
    texts have identical sketches. Sketches must use the same settings to be compared or merged.
    """
    require_positive(shingle_words=shingle_words)
    threshold = _hash_threshold(fraction)

    def sketch_slice(texts: pa.Array) -> pa.Array:
        hashes, bounds = split_words(texts).shingles(shingle_words)
        hashes = (hashes >> 1).view(np.int64)
        sampled = np.flatnonzero(hashes <= threshold)
        text_idx = np.searchsorted(bounds, sampled, side="right") - 1
        hashes = hashes[sampled][np.lexsort((hashes[sampled], text_idx))]
        unique = run_starts(hashes) | run_starts(text_idx)
        return to_lists(
            hashes[unique], np.searchsorted(text_idx[unique], np.arange(len(bounds)))
        )

    @F.arrow_udf("array<long>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        return map_slices(sketch_slice, texts)

    return scaled_sketch(text)


def fingerprint(
    text: ColumnOrName, fraction: float = 1 / 8, shingle_words: int = 5
) -> Column:
    """Return the ``sketch``, falling back to a digest of the text if the sketch is empty.

    Null is treated as an empty string. The digest is negative and sampled hashes never are, so a
    text that uses the fallback matches only its exact duplicates.
    """
    hashes = sketch(text, fraction, shingle_words)
    digest = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseOR(-(2**63))
    return F.when(F.size(hashes) > 0, hashes).otherwise(F.array(digest))


def downsample(hashes: ColumnOrName, fraction: float) -> Column:
    """Downsample a sketch, equivalent to sketching the same text at a smaller ``fraction``."""
    return F.filter(hashes, lambda value: value <= _hash_threshold(fraction))


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    hex_hashes = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate Jaccard similarity from two sketches, returning null if both are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Union each group's sketches, returning one row per ``hash`` as the union is unbounded."""
    return sketches.select(*keys, F.explode("sketch").alias("hash")).distinct()


def containment_in_corpus(sketches: DataFrame, corpus_hashes: DataFrame) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id`` in the output of ``merge_sketches``."""
    lookup = materialize(
        corpus_hashes.select("hash", F.lit(True).alias("is_known")).distinct()
    )
    hashes = sketches.select(
        "doc_id", F.explode_outer("sketch").alias("hash")
    ).distinct()
    ratio = F.try_divide(F.count("is_known"), F.count("hash"))
    return (
        hashes.join(lookup, "hash", "left")
        .groupBy("doc_id")
        .agg(ratio.alias("containment"))
    )


def _hash_threshold(fraction: float) -> int:
    require_between(2**-32, 1, fraction=fraction)
    return int(fraction * 2**63) - 1
