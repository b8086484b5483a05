"""Exact term counts per language and source, with minimal shuffling of term strings.

1. One pass over the texts pre-aggregates terms within each task and writes the partial counts to
   Parquet, so that each later step reads only the columns it needs.
2. Document frequencies are summed by 64-bit digest. If a digest is below the threshold, all terms
   that share it are pruned.
3. The minimum and maximum term are computed for each frequent digest. They differ if and only if
   there is a hash collision, in which case the digest is split into numbered variants.
4. The counts are shuffled by digest and variant. Term strings are joined back from ``vocabulary``.

Only step 3 shuffles term strings, and it carries no counts. A task emits each term once per partial
aggregate, so neither a frequent word nor a huge source creates a hot key.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.llm.arrays import (
    slice_batches,
    bounds_to_row_indices,
    run_starts,
    to_lists,
)
from peakwatch.llm.frames import broadcast_if_small, materialize_with_row_ids
from peakwatch.llm.words import split_words
from peakwatch.sources.workspace import materialize_to_parquet

_DIGEST = ["lang_id", "digest"]
_TERM = [*_DIGEST, "variant"]
_TALLY_SCHEMA = (
    "lang_id long, term string, n_docs int, group_ids array<long>, counts array<long>"
)

# Number of (document, term) counts a task buffers before aggregating, which bounds its memory use.
_TALLY_CELLS = 1 << 21


class TermCounts(NamedTuple):
    """Three materialized tables that join on fixed-width ids.

    ``groups``      ``lang``, ``source``, ``lang_id`` and ``group_id``
    ``vocabulary``  ``lang_id``, ``term_id`` and ``term``
    ``counts``      ``group_id``, ``term_id``, a positive ``count``, and the term's ``lang_count``
    """

    groups: DataFrame
    vocabulary: DataFrame
    counts: DataFrame


def count_terms(
    docs_df: DataFrame, min_documents: int, digest_bits: int = 64
) -> TermCounts:
    """Count terms per ``lang`` and ``source``.

    Only terms that appear in at least ``min_documents`` documents of the language are included.
    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. The result is the
    same for any ``digest_bits``; fewer bits only cause more collisions.
    """
    group_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("lang", "source")
    )
    docs_df = docs_df.select(*group_cols, "text").toDF("lang", "source", "text")
    groups_df = materialize_to_parquet(docs_df.select("lang", "source").distinct())
    ids = _build_unique_ids(groups_df)
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)
    counted_df = (
        docs_df.withColumns(ids)
        .select(*ids, "text")
        .mapInArrow(_count_partition_terms, _TALLY_SCHEMA)
    )
    partials_df = materialize_to_parquet(counted_df.withColumn("digest", digest))
    vocabulary = _build_vocabulary(partials_df, min_documents)
    return TermCounts(
        groups_df.withColumns(ids),
        vocabulary.select("lang_id", "term_id", "term"),
        materialize_to_parquet(_aggregate_term_counts(partials_df, vocabulary)),
    )


def _build_unique_ids(groups_df: DataFrame) -> dict[str, Column]:
    """Build collision-free language and group hash expressions to assign ids without a join."""
    for seed in itertools.count():
        ids = {
            "lang_id": F.xxhash64(F.lit(seed), "lang"),
            "group_id": F.xxhash64(F.lit(seed), "lang", "source"),
        }
        are_unique = (F.count_distinct(ids["lang_id"]) == F.count_distinct("lang")) & (
            F.count_distinct(ids["group_id"]) == F.count("*")
        )
        if groups_df.agg(are_unique).first()[0]:
            return ids


def _build_vocabulary(partials_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the frequent terms. ``variant`` starts at 1 for colliding digests, otherwise is 0."""

    def find_frequent_keys(df: DataFrame, *keys: str) -> DataFrame:
        is_frequent = (F.sum("n_docs") >= min_documents).alias("is_frequent")
        return df.groupBy(*keys).agg(is_frequent).filter("is_frequent").select(*keys)

    def filter_by_digest(digests_df: DataFrame) -> DataFrame:
        return partials_df.join(
            broadcast_if_small(digests_df.select(_DIGEST)), _DIGEST, "left_semi"
        )

    terms_df = materialize_to_parquet(
        filter_by_digest(
            materialize_to_parquet(find_frequent_keys(partials_df, *_DIGEST))
        )
        .groupBy(_DIGEST)
        .agg(
            F.min("term").alias("term"),
            (F.min("term") != F.max("term")).alias("collides"),
        )
    )
    unique_df = terms_df.filter(~F.col("collides")).select(
        *_DIGEST, "term", F.lit(0).alias("variant")
    )
    colliding_df = find_frequent_keys(
        filter_by_digest(terms_df.filter("collides")), *_DIGEST, "term"
    ).withColumn(
        "variant", F.row_number().over(Window.partitionBy(_DIGEST).orderBy("term"))
    )
    return materialize_with_row_ids(
        unique_df.unionByName(colliding_df)
    ).withColumnRenamed("row_id", "term_id")


def _aggregate_term_counts(partials_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    variants_df = vocabulary.filter(F.col("variant") > 0).select(*_TERM, "term")
    resolved_df = partials_df.join(
        broadcast_if_small(variants_df), [*_DIGEST, "term"], "left"
    )
    group_counts = F.inline(F.arrays_zip("group_ids", "counts")).alias(
        "group_id", "count"
    )
    return (
        resolved_df.fillna({"variant": 0})
        .select(*_TERM, "group_ids", "counts")
        .join(broadcast_if_small(vocabulary.select(*_TERM, "term_id")), _TERM)
        # Repartition before exploding so that the aggregation and the window share one shuffle.
        .repartition(*_TERM)
        .select(*_TERM, "term_id", group_counts)
        .groupBy(*_TERM, "term_id", "group_id")
        .agg(F.sum("count").alias("count"))
        .withColumn("lang_count", F.sum("count").over(Window.partitionBy(_TERM)))
        .drop(*_TERM)
    )


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ids, doc_terms, n_docs, n_entries = [], [], 0, 0
    for batch in slice_batches(batches):
        ids.append(
            np.column_stack(
                [batch[name].to_numpy() for name in ("lang_id", "group_id")]
            )
        )
        doc_terms.append(_count_document_terms(batch["text"], n_docs))
        n_docs = n_docs + len(batch)
        n_entries = n_entries + len(doc_terms[-1])
        if n_docs + n_entries >= _TALLY_CELLS:
            yield _combine_document_counts(
                np.concatenate(ids), pa.Table.from_batches(doc_terms)
            )
            ids, doc_terms, n_docs, n_entries = [], [], 0, 0
    if n_entries:
        yield _combine_document_counts(
            np.concatenate(ids), pa.Table.from_batches(doc_terms)
        )


def _count_document_terms(texts: pa.Array, doc_offset: int) -> pa.RecordBatch:
    """Compute term frequencies per document, numbering the documents from ``doc_offset``."""
    words = split_words(texts, ascii_rules=True, digits=False)
    encoded = words.strings().view(pa.string()).dictionary_encode()
    doc_term_keys = (
        bounds_to_row_indices(words.bounds) << 32 | encoded.indices.to_numpy()
    )
    unique_keys, counts = np.unique(doc_term_keys, return_counts=True)
    terms = pa.DictionaryArray.from_arrays(
        unique_keys.astype(np.int32), encoded.dictionary
    )
    docs = (unique_keys >> 32).astype(np.int32) + doc_offset
    return pa.record_batch(
        {"doc": docs, "term": terms, "count": counts.astype(np.int32)}
    )


def _combine_document_counts(ids: np.ndarray, doc_terms: pa.Table) -> pa.RecordBatch:
    """Aggregate per-document counts into one row per language and term.

    ``ids`` holds the language id and group id of each document.
    """
    groups, group_idx = np.unique(ids, axis=0, return_inverse=True)
    terms = doc_terms["term"].combine_chunks()
    keys = (
        terms.indices.to_numpy().astype(np.int64) << 32
        | group_idx[doc_terms["doc"].to_numpy()]
    )
    order = np.argsort(keys)
    key_starts = np.flatnonzero(run_starts(keys[order]))
    counts = np.add.reduceat(
        doc_terms["count"].to_numpy()[order], key_starts, dtype=np.int64
    )
    term, group = np.divmod(keys[order[key_starts]], 1 << 32)
    lang_id = groups[group, 0]
    group_id = groups[group, 1]
    row_starts = np.flatnonzero(run_starts(term) | run_starts(lang_id))
    bounds = np.append(row_starts, len(key_starts))
    return pa.record_batch(
        {
            "lang_id": lang_id[row_starts],
            "term": terms.dictionary.take(term[row_starts]),
            "n_docs": np.diff(key_starts[row_starts], append=len(keys)).astype(
                np.int32
            ),
            "group_ids": to_lists(group_id, bounds),
            "counts": to_lists(counts, bounds),
        }
    )
