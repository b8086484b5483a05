"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards, builds a suffix array over each shard's words, and looks
up every suffix of every benchmark item by binary search. This yields the longest verbatim matches
and their offsets on both sides. Words are compared exactly, and the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.functions.numeric import integer_divide
from peakwatch.llm.arrays import (
    map_slices,
    concat_ranges,
    run_starts,
    split_by_size,
    to_lists,
)
from peakwatch.llm.frames import text_digest, with_exclusive_prefix_sum
from peakwatch.llm.suffix_array import SuffixArray
from peakwatch.llm.words import split_words
from peakwatch.sources.workspace import materialize_to_parquet

_MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
_SPANS_SCHEMA = "array<struct<start: long, length: long>>"

# Maximum window occurrences expanded into matches per batch, unless a single item has more.
_OCCURRENCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents against a ``benchmark`` with ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is at least ``window`` consecutive words of an item, or all of a shorter item. A document is
    contaminated when it has a match and its matches cover at least ``min_share`` of its words.

    Null texts and texts without words never match, and long texts are not truncated. Each document
    row is evaluated independently, and its other columns may have any name. Duplicate items count
    once, and an item with a null id is matched but not counted. An empty benchmark flags no
    documents, and empty input produces empty output.

    Each suffix array indexes ``shard_bytes`` of text. The benchmark is broadcast in blocks of
    ``block_bytes``, each of which requires one pass over the documents.
    """

    window: int = 13
    min_share: float = 0.05
    shard_bytes: int = 4 << 20
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        require_between(0, 1, min_share=self.min_share)
        require_positive(
            window=self.window,
            shard_bytes=self.shard_bytes,
            block_bytes=self.block_bytes,
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's total and matched word counts, matched items and contamination flag.

        ``matches`` holds the longest match per item, taking the earliest on ties. Each has a
        ``length`` and the zero-based word offsets ``start`` and ``item_start``.
        """
        item_ids = F.sort_array(F.array_compact(F.array_distinct("matches.item_id")))
        return self._judge(docs.select("doc_id", "text"), benchmark).select(
            "row.doc_id",
            "n_words",
            "n_hit",
            item_ids.alias("item_ids"),
            "contaminated",
            "matches",
        )

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Filter out contaminated rows and return the rest unchanged."""
        return (
            self._judge(docs, benchmark).filter(~F.col("contaminated")).select("row.*")
        )

    def _judge(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        blocks = self._blocks(benchmark)
        searches = (
            self._search(docs.sparkSession, items, F.col("row.text"))
            for items in blocks
        )
        keyed = docs.select(F.struct("*").alias("row"), text_digest().alias("key"))
        results = keyed.select("*", next(searches).alias("found")).select(
            "row", "key", "found.*"
        )
        # For the remaining blocks, materialize only the matches, keyed by text digest.
        if extra_matches := [
            materialize_to_parquet(_find_matches(keyed, search)) for search in searches
        ]:
            aggs = [
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("matches", "covered")
            ]
            grouped = reduce(DataFrame.union, extra_matches).groupBy("key")
            results = results.join(
                materialize_to_parquet(grouped.agg(F.struct(*aggs).alias("more"))),
                "key",
                "left",
            )
            for name in ("matches", "covered"):
                combined = F.sort_array(F.concat(name, f"more.{name}"))
                results = results.withColumn(name, F.coalesce(combined, name))
        n_hit = F.col("n_hit")
        contaminated = (n_hit > 0) & (F.try_divide(n_hit, "n_words") >= self.min_share)
        with_coverage = results.withColumn("n_hit", _count_covered_words("covered"))
        return with_coverage.withColumn("contaminated", contaminated)

    def _blocks(self, benchmark: DataFrame) -> Iterator[pa.Table]:
        items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
        item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
        total_bytes = items.agg(F.zeroifnull(F.sum(item_bytes))).first()[0]
        if total_bytes <= self.block_bytes:
            yield items.toArrow()
            return
        with_offsets = materialize_to_parquet(
            with_exclusive_prefix_sum(items, "offset", item_bytes, ["item_id", "text"])
        )
        for block in range(-(-total_bytes // self.block_bytes)):
            yield with_offsets.filter(
                integer_divide("offset", self.block_bytes) == block
            ).toArrow()

    def _search(self, spark: SparkSession, items: pa.Table, text: Column) -> Column:
        queries = spark.sparkContext.broadcast(_build_queries(items, self.window))
        shard_bytes = self.shard_bytes

        @F.arrow_udf(
            f"n_words long, matches {_MATCHES_SCHEMA}, covered {_SPANS_SCHEMA}"
        )
        def search_shards(texts: pa.Array) -> pa.Array:
            return map_slices(
                lambda shard: _search_shard(shard, queries.value), texts, shard_bytes
            )

        return search_shards(text)


def summarize_leaked_items(report: DataFrame) -> DataFrame:
    """Aggregate a report into each matched item's row count, longest match and its location."""
    matches = report.select("doc_id", F.inline("matches"))
    location = F.struct("length", "doc_id", "start", "item_start")
    longest = F.min_by(location, F.struct(-F.col("length"), location)).alias("longest")
    per_item = matches.groupBy("item_id").agg(F.count("*").alias("n_rows"), longest)
    return per_item.select("item_id", "n_rows", "longest.*")


def _find_matches(df: DataFrame, search: Column) -> DataFrame:
    results = df.select("key", search.alias("found")).select("key", "found.*")
    return results.filter(F.size("matches") > 0).drop("n_words").distinct()


def _build_queries(items: pa.Table, window: int) -> SimpleNamespace:
    """Encode the items as word ids, terminating each item with -1, and build the query windows."""
    words = split_words(items["text"].combine_chunks(), ascii_rules=True)
    encoded = words.strings().dictionary_encode()
    item_starts = words.bounds[:-1] + np.arange(len(items))
    n_windows = np.maximum(words.counts - window + 1, np.minimum(words.counts, 1))
    return SimpleNamespace(
        item_ids=items["item_id"].combine_chunks(),
        item_starts=item_starts,
        items=np.repeat(np.arange(len(items), dtype=np.int32), n_windows),
        vocabulary=encoded.dictionary,
        codes=np.insert(encoded.indices.to_numpy(), words.bounds[1:], -1),
        starts=concat_ranges(item_starts, n_windows).astype(np.int32),
        lengths=np.repeat(np.minimum(words.counts, window), n_windows).astype(np.int32),
    )


def _search_shard(texts: pa.Array, queries: SimpleNamespace) -> pa.StructArray:
    words = split_words(texts, ascii_rules=True)
    encoded = words.strings().dictionary_encode()
    # End each document with a unique sentinel so that matches cannot cross document boundaries.
    sentinels = len(encoded.dictionary) + np.arange(len(texts))
    index = SuffixArray(
        np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinels)
    )
    shard_codes = (
        pc.index_in(queries.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
    )
    patterns = np.append(shard_codes, -1)[queries.codes]
    text_starts = words.bounds + np.arange(len(words.bounds))

    longest = [np.empty((4, 0), np.int64)]
    match_ends = np.zeros(len(index.symbols), np.int64)
    for windows in _find_matching_windows(index, patterns, queries):
        starts = queries.starts[windows]
        lengths = queries.lengths[windows]
        pos, pattern_pos, length = index.longest_matches(patterns, starts, lengths)
        np.maximum.at(match_ends, pos, pos + length)
        text_idx, item_idx = _find_segment_indices(
            text_starts, pos
        ), _find_segment_indices(queries.item_starts, pattern_pos)
        order = np.lexsort((pattern_pos, pos, -length, item_idx, text_idx))
        best = order[run_starts(text_idx[order]) | run_starts(item_idx[order])]
        longest.append(
            np.stack([column[best] for column in (pos, pattern_pos, length, item_idx)])
        )
    longest = np.hstack(longest)
    pos, pattern_pos, length, item_idx = longest[
        :, np.argsort(longest[0], kind="stable")
    ]
    is_covered = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    span_starts, span_ends = (
        np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    )

    def group_by_text(pos: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.ListArray:
        structs = pa.record_batch(
            {
                "start": pos - text_starts[_find_segment_indices(text_starts, pos)],
                **fields,
            }
        )
        return to_lists(structs.to_struct_array(), np.searchsorted(pos, text_starts))

    item_id = queries.item_ids.take(item_idx)
    item_start = pattern_pos - queries.item_starts[item_idx]
    results = {
        "n_words": words.counts,
        "matches": group_by_text(
            pos, length=length, item_id=item_id, item_start=item_start
        ),
        "covered": group_by_text(span_starts, length=span_ends - span_starts),
    }
    return pa.record_batch(results).to_struct_array()


def _find_matching_windows(
    index: SuffixArray, patterns: np.ndarray, queries: SimpleNamespace
) -> Iterator[np.ndarray]:
    """Yield the indices of windows found in the shard, in batches that never split an item."""
    low, high = index.find(patterns, queries.starts, queries.lengths)
    matched_windows = np.flatnonzero(low < high)
    items = queries.items[matched_windows]
    occurrences_per_item = np.bincount(items, (high - low)[matched_windows]).astype(
        np.int64
    )
    for batch in split_by_size(occurrences_per_item, _OCCURRENCES_PER_BATCH):
        yield matched_windows[slice(*np.searchsorted(items, [batch.start, batch.stop]))]


def _find_segment_indices(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, positions, side="right") - 1


def _count_covered_words(spans_col: str) -> Column:
    """Count the words covered by at least one span. Spans must be sorted by start offset."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(covered, max_end).cast("struct<covered: long, reached: long>")

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["start"] + span["length"])
        newly_covered = max_end - F.greatest(acc["reached"], span["start"])
        return make_state(acc["covered"] + newly_covered, max_end)

    return F.aggregate(spans_col, make_state(F.lit(0), F.lit(0)), merge_span)["covered"]
