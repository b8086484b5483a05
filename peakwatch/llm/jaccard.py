"""A self-join of documents on the Jaccard similarity of their word n-grams.

1. Exact duplicates are collapsed into one text, and each MinHash signature is split into LSH bands.
2. Texts are shuffled on their band hashes. Those that share such a bucket are candidates.
3. Candidates are partitioned into blocks of bounded size, mostly keeping each bucket together. Two
   blocks that share a bucket form a block pair (tile), so a skewed bucket becomes many tiles.
4. A task compares a tile's texts on their full n-gram sets. It emits a link count and one edge
   per text, never the pairs, and connected components turn those edges into classes.

Counting the links among ``m`` distinct, mutually similar texts takes ``m * m`` comparisons; they
are spread evenly over the cluster. Exact duplicates cost nothing beyond their signature.

Deduplication needs no counts. It first connects each large candidate group (``crowd``) using two
independent block assignments, then skips the pairs already connected, so its cost is linear in the
size of such a group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.llm.arrays import (
    counts_to_bounds,
    slice_batches,
    mix64,
    bounds_to_row_indices,
    run_starts,
    to_lists,
)
from peakwatch.llm.components import connected_components
from peakwatch.llm.frames import (
    get_shuffle_partitions,
    materialize_with_row_ids,
    text_digest,
)
from peakwatch.llm.words import split_words
from peakwatch.sources.workspace import materialize, materialize_to_parquet

# Number of shingles (incidence matrix columns) per matrix multiplication.
_MATRIX_COLUMNS = 2048

# Minimum block size when splitting blocks to increase parallelism.
_MIN_TEXTS_PER_BLOCK = 64

# Up to this many blocks, comparing all pairs in a group costs no more than connecting it first.
_SMALL_BLOCK_COUNT = 3

# This many ids make a 32 MB broadcast, which is cheap compared with the text shuffle it avoids.
_MAX_BROADCAST_IDS = 2_000_000


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the LSH band count and rows per band that achieve ``recall`` at ``threshold``.

    Picks the longest bands that fit in ``max_hashes``, since they give the fewest false positives.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(f"{max_hashes} hashes cannot reach recall {recall} at {threshold}")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``shingle_words``-gram sets have Jaccard similarity >= ``threshold``.

    Every link is verified. A pair exactly at the threshold is found with probability ``recall``,
    and more similar pairs with higher probability. A text shorter than one n-gram is a single
    shingle. Texts without words, including null and empty ones, link only to identical texts.
    Duplicate rows link to each other like any exact duplicates. Texts are never truncated, other
    columns are ignored regardless of their names, and empty input gives an empty result.

    ``block_texts`` and ``block_shingles`` set the block size, which bounds a task's memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 1000
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        require_between(0, 1, threshold=self.threshold, recall=self.recall)
        require_positive(
            shingle_words=self.shingle_words,
            block_texts=self.block_texts,
            block_shingles=self.block_shingles,
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` to other rows.

        A class is a connected component of the link graph, identified by its smallest non-null id.
        """
        signatures = self._sign(docs)
        members = self._members(docs, signatures, count_links=True)
        representatives = materialize(
            _select_representatives(members)
            .drop("key")
            .withColumnRenamed("first_id", "class_id")
        )
        return (
            signatures.select("doc_id", "key")
            .join(members.join(representatives, "component"), "key")
            .select("doc_id", "class_id", "class_size", "n_links")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the full row with the smallest id in each class, breaking ties arbitrarily."""
        representatives = _select_representatives(
            self._members(docs, self._sign(docs), count_links=False)
        )
        return _attach_document_rows(docs, representatives).select("row.*")

    def _sign(self, docs: DataFrame) -> DataFrame:
        bands, rows = choose_banding(self.threshold, self.recall, self.max_hashes)
        shingle_words = self.shingle_words

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                hashes, bounds = split_words(batch["text"]).shingles(shingle_words)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "key": batch["key"],
                        "n_shingles": np.diff(bounds),
                        "buckets": _band_hashes(hashes, bounds, bands, rows),
                    }
                )

        keyed = docs.select(
            F.col("doc_id").cast("long"), text_digest().alias("key"), "text"
        )
        schema = "doc_id long, key binary, n_shingles long, buckets array<long>"
        return materialize_to_parquet(keyed.mapInArrow(compute_signatures, schema))

    def _members(
        self, docs: DataFrame, signatures: DataFrame, count_links: bool
    ) -> DataFrame:
        """Return each distinct text's ``component``; ``n_links`` is complete if ``count_links``."""
        texts = materialize_with_row_ids(
            signatures.groupBy("key").agg(
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in ("n_shingles", "buckets")),
            )
        ).withColumnRenamed("row_id", "node")
        candidates = _find_candidates(texts)
        candidate_texts = _fetch_candidate_texts(docs, candidates)
        find_links = self._all_links if count_links else self._connecting_links
        links = find_links(candidates, candidate_texts)
        counts = links.groupBy(F.col("a").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        return materialize(
            texts.join(counts, "node", "left")
            .join(connected_components(links.select("a", "b")), "node", "left")
            .select(
                "key",
                "first_id",
                "copies",
                F.coalesce("component", "node").alias("component"),
                (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            )
        )

    def _all_links(
        self, candidates: DataFrame, candidate_texts: DataFrame
    ) -> DataFrame:
        entries = self._entries(candidates).withColumn("is_settled", F.lit(False))
        return self._link(_build_block_pairs(entries), candidate_texts)

    def _connecting_links(
        self, candidates: DataFrame, candidate_texts: DataFrame
    ) -> DataFrame:
        """Return a subset of the links that yields the same connected components."""
        block_counts = candidates.groupBy("crowd").agg(
            F.ceil(F.sum(self._load())).alias("n_blocks")
        )
        block_counts = materialize(
            block_counts.filter(F.col("n_blocks") > _SMALL_BLOCK_COUNT)
        )
        if block_counts.isEmpty():
            return self._all_links(candidates, candidate_texts)
        block_ids = F.explode(F.array(_block(deal=1), _block(deal=2))).alias("block")
        assigned = candidates.join(block_counts, "crowd").select("node", block_ids)
        initial_links = self._link(
            assigned.withColumn("other", F.col("block")), candidate_texts
        )
        components = connected_components(initial_links.select("a", "b"))
        flagged = _with_settled_flag(
            candidates.join(components, "node", "left"), within="crowd"
        )
        # Texts outside the largest component get separate blocks, so the rest only need to be
        # compared against those blocks.
        regrouped = flagged.withColumn("crowd", F.xxhash64("crowd", "is_settled"))
        entries = _with_settled_flag(self._entries(regrouped), within="bucket")
        return initial_links.union(
            self._link(_build_block_pairs(entries), candidate_texts)
        )

    def _load(self) -> Column:
        """Return the fraction of a block's capacity that a text uses."""
        return F.greatest(
            F.col("n_shingles") / self.block_shingles, F.lit(1 / self.block_texts)
        )

    def _entries(self, candidates: DataFrame) -> DataFrame:
        """Return one row per candidate and ``bucket``, with the candidate's assigned ``block``."""
        n_tasks = get_shuffle_partitions(candidates.sparkSession)
        parallel_blocks = F.least(
            F.count("*") / _MIN_TEXTS_PER_BLOCK, F.lit(2 * math.sqrt(n_tasks))
        )
        n_blocks = F.ceil(F.greatest(F.sum(self._load()), parallel_blocks)).alias(
            "n_blocks"
        )
        block_counts = materialize(candidates.groupBy("crowd").agg(n_blocks))
        assigned = candidates.join(block_counts, "crowd").withColumn(
            "block", _block(deal=0)
        )
        return assigned.withColumn("bucket", F.explode("buckets")).drop("buckets")

    def _link(self, block_pairs: DataFrame, candidate_texts: DataFrame) -> DataFrame:
        """Compare each ``node`` in a ``block`` with the paired nodes from the ``other`` block."""
        tiles = (
            block_pairs.join(candidate_texts, "node")
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .groupBy("low", "high")
        )
        schema = "a long, b long, n_links long"
        return materialize(
            tiles.applyInArrow(lambda tile: self._link_tile(tile), schema)
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Return each linked node ``a``, its smallest reachable node ``b`` and linked row count."""
        tile = tile.sort_by("node")
        node, copies, block, other = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "other")
        )
        shingles = split_words(tile["text"].combine_chunks()).shingles(
            self.shingle_words
        )
        adjacency = (_pairwise_jaccard(*shingles) >= self.threshold) & (
            other[:, None] == block
        )
        np.fill_diagonal(adjacency, False)
        n_links = adjacency @ copies
        edges = pa.table(
            {"a": node, "b": node[_label_components(adjacency)], "n_links": n_links}
        )
        return edges.filter(n_links > 0)


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return texts that share ``buckets``, with the smallest node in those buckets as ``crowd``."""
    entries = texts.select("node", F.explode("buckets").alias("bucket"))
    node_ranges = entries.groupBy("bucket").agg(
        F.min("node").alias("crowd"), F.max("node").alias("last")
    )
    shared_buckets = materialize(
        node_ranges.filter(F.col("crowd") < F.col("last")).drop("last")
    )
    return materialize(
        entries.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.min("crowd").alias("crowd"), F.collect_list("bucket").alias("buckets"))
        .join(texts.drop("buckets"), "node")
    )


def _fetch_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch the candidates' texts. If their ids fit in a broadcast, no other texts are shuffled."""
    docs = docs.select("doc_id", "text")
    ids = candidates.select(F.zeroifnull("first_id").alias("wanted"))
    if ids.count() <= _MAX_BROADCAST_IDS:
        is_candidate = F.zeroifnull(F.col("doc_id").cast("long")) == F.col("wanted")
        docs = docs.join(F.broadcast(ids), is_candidate, "left_semi")
    return materialize_to_parquet(
        _attach_document_rows(docs, candidates).select("node", "copies", "row.text")
    )


def _block(deal: int) -> Column:
    """Hash a ``node`` to a block in its group; each ``deal`` seeds an independent assignment."""
    block_index = F.pmod(F.xxhash64(F.lit(deal), "node"), F.col("n_blocks"))
    return F.xxhash64(F.lit(deal), "crowd", block_index)


def _with_settled_flag(df: DataFrame, within: str) -> DataFrame:
    """Add ``is_settled``: whether a row belongs to the largest ``component`` of its group."""
    df = materialize_to_parquet(df)
    sizes = df.filter(F.isnotnull("component")).groupBy(within, "component").count()
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    is_settled = F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
    joined = df.join(
        materialize_to_parquet(sizes.groupBy(within).agg(largest)), within, "left"
    )
    return joined.withColumn("is_settled", is_settled).drop("largest")


def _build_block_pairs(entries: DataFrame) -> DataFrame:
    """For each block pair, return the texts that share a bucket with a text in the other block.

    Pairs of ``is_settled`` texts within a bucket are skipped because they are already connected.
    """
    groups = materialize(
        entries.groupBy("bucket", "block", "is_settled").agg(
            F.collect_list("node").alias("nodes")
        )
    )
    unsettled = groups.filter(~F.col("is_settled"))
    settled = groups.filter("is_settled")

    def join_on_bucket(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            right.select("bucket", F.col("block").alias("other")), "bucket"
        )

    return (
        join_on_bucket(groups, unsettled)
        .union(join_on_bucket(unsettled, settled))
        .filter(
            (F.col("block") != F.col("other"))
            | (F.size("nodes") > 1)
            | F.col("is_settled")
        )
        .groupBy("block", "other")
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
        .select("block", "other", F.explode("nodes").alias("node"))
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    representative = F.min(F.struct(F.isnull("first_id"), "first_id", "key")).alias(
        "head"
    )
    classes = members.groupBy("component").agg(
        representative, F.sum("copies").alias("class_size")
    )
    return classes.select("component", "head.first_id", "head.key", "class_size")


def _attach_document_rows(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join one document ``row`` to each text on its ``key`` and ``first_id``."""

    def build_join_key(key: Column, id_column: str) -> Column:
        return F.concat_ws(":", F.hex(key), F.col(id_column).cast("long")).alias(
            "identity"
        )

    keyed_docs = docs.select(
        build_join_key(text_digest(), "doc_id"), F.struct("*").alias("row")
    )
    keyed_texts = texts.select("*", build_join_key(F.col("key"), "first_id"))
    return keyed_docs.dropDuplicates(["identity"]).join(keyed_texts, "identity")


def _band_hashes(
    hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int
) -> pa.ListArray:
    """Hash each band of each text's MinHash signature; texts without shingles get an empty list."""
    has_shingles = np.diff(bounds) > 0
    starts = bounds[:-1][has_shingles]
    low = hashes.astype(np.uint32)
    high = (hashes >> 32).astype(np.uint32) | 1
    factors = mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32)
    buckets = np.empty((len(starts), bands), np.uint64)
    for band, band_factors in enumerate(factors.reshape(bands, rows)):
        bucket = np.full(len(starts), band << 32, np.uint64)
        for factor in band_factors:
            bucket = mix64(bucket + np.minimum.reduceat(high * factor + low, starts))
        buckets[:, band] = bucket
    return to_lists(
        buckets.ravel().view(np.int64), counts_to_bounds(has_shingles * bands)
    )


def _pairwise_jaccard(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the texts' Jaccard similarity matrix; only off-diagonal entries are valid."""
    n_texts = len(bounds) - 1
    packed_keys = np.sort(
        np.unique(hashes, return_inverse=True)[1] * n_texts
        + bounds_to_row_indices(bounds)
    )
    shingle_idx, text_idx = np.divmod(packed_keys[run_starts(packed_keys)], n_texts)
    sizes = np.bincount(text_idx, minlength=n_texts)
    is_shared = np.bincount(shingle_idx)[shingle_idx] > 1
    column_idx = np.cumsum(run_starts(shingle_idx[is_shared])) - 1
    text_idx = text_idx[is_shared]
    intersection = np.zeros((n_texts, n_texts))
    for start in range(0, column_idx.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(column_idx, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((n_texts, column_idx[chunk][-1] - start + 1), np.float32)
        incidence[text_idx[chunk], column_idx[chunk] - start] = 1
        intersection += incidence @ incidence.T
    return intersection / (sizes[:, None] + sizes - intersection)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
