"""Detect exact and near-duplicate passages across documents.

1. Extract seeds from each document: all of its word k-mers, with k small enough that every
   duplicate passage contains some unedited seeds.
2. Join each occurrence of a seed to its first occurrence in the corpus. A passage shared by a
   million documents then produces a million matches rather than one per pair of documents.
3. Build collinear chains from the matches between a document and each source, with gap costs.
4. Fetch the words around each chain from both documents and align them.
5. A seed's first occurrence may be a short quotation that masks a longer duplicate between later
   documents. Each repeated seed not yet covered by a passage is therefore compared with all its
   earlier occurrences, and steps 3 and 4 are repeated for the sources that yield a passage.
   This second pass also covers a long run of one repeated line or word with a source's shorter run.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.llm.arrays import (
    SLICE_BYTES,
    counts_to_bounds,
    slice_batches,
    bounds_to_row_indices,
    concat_ranges,
    run_starts,
    split_by_size,
    to_binary,
)
from peakwatch.llm.chaining import (
    Match,
    PassageRule,
    align_chains,
    find_collinear_chains,
    select_non_redundant_chains,
)
from peakwatch.llm.frames import (
    broadcast_if_small,
    short_lived_shuffles,
    get_shuffle_partitions,
    materialize_with_row_ids,
)
from peakwatch.llm.seed_index import DOCUMENT_KEYS, find_shared_runs
from peakwatch.llm.seed_sources import SOURCES_SCHEMA, choose_sources
from peakwatch.llm.words import Words, split_words
from peakwatch.sources.workspace import materialize_to_parquet

# Excerpt requests are grouped by at most 2 ** 12 chains, so a heavily quoted text avoids task skew.
_REQUEST_BITS = 12

# Per-document lists up to this total size are broadcast to avoid shuffling the texts.
_MAX_BROADCAST_BYTES = 32 << 20

# Estimated in-memory size of a row or struct with up to five small fields.
_ROW_BYTES = 56

# Target seeds are bucketed into cells of 2 ** 6 consecutive ids for the range join with seed runs.
_CELL_BITS = 6

# Each shuffle wave holds contexts of about this multiple of the total text size, or this minimum.
_WAVE_TEXTS = 2
_MIN_WAVE_BYTES = 512 << 20

_PLACES = "doc long, text_crc32 long, at long, seed long, n_open long, follows long"
_OPEN_SEEDS = (
    f"{_PLACES}, previous long, source long, source_crc32 long, source_at long"
)
_SEEDS_IN_CONTEXT = f"{_PLACES}, inner long, context binary"
_CHAINS = "doc long, text_crc32 long, source long, source_crc32 long, chain array<array<long>>"
_PASSAGE_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "n_words",
    "n_edits",
    "first_word",
    *DOCUMENT_KEYS,
)


@dataclass(frozen=True)
class PassageFinder:
    """Finds passages of at least ``min_words`` words duplicated from a document with a lower id.

    A passage may differ from its source by one word edit per ``1 / (1 - min_identity)`` words;
    case and punctuation are ignored. The seed length is derived from these two settings so that
    every passage shares seeds with its source. A passage is found even if earlier documents quote
    parts of it. To support this, occurrences of boilerplate too short to be a passage are compared
    through an index of their context words, about ``tile_size`` per task. Each occurrence is
    replicated to enough tiles to be compared with all the others, so above that size the cost
    grows superlinearly with the number of occurrences.

    Null, empty and short texts have no passages, long texts are never truncated, and duplicates
    within a document are ignored. Rows with the same id and text count as one document; different
    texts with the same id, or a null id, are separate documents ordered by their hashes. Other
    columns are ignored regardless of name, and empty input produces empty output.
    """

    min_words: int = 50
    min_identity: float = 0.8
    gap_cost: float = 0.1
    tile_size: int = 12_000

    def __post_init__(self) -> None:
        require_positive(min_words=self.min_words, tile_size=self.tile_size)
        require_between(0.5, 0.999, min_identity=self.min_identity)
        require_between(0, 1, gap_cost=self.gap_cost)

    @cached_property
    def _rule(self) -> PassageRule:
        return PassageRule(self.min_words, self.min_identity)

    @property
    def seed_words(self) -> int:
        """The seed length in words."""
        return self._rule.seed_words

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per duplicate passage.

        Each row has the passage and source offsets, ``n_words``, ``n_edits`` and ``identity``.
        Offsets are zero-based character positions with an exclusive end. Passages in a document
        may overlap, but none is contained in another.
        """
        texts = docs.select(
            F.col("doc_id").cast("long"),
            F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc"),
            F.crc32("text").alias("text_crc32"),
            "text",
        )
        text_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
        with short_lived_shuffles(docs.sparkSession):
            shared_runs = materialize_to_parquet(
                find_shared_runs(texts, self._rule, text_bytes)
            )
            chains = shared_runs.drop("plain").mapInArrow(self._chain, _CHAINS)
            found = self._passages(chains, texts)
            missed = self._hidden_passages(
                shared_runs.drop("numbered"), found, texts, text_bytes
            )
        passages = _deduplicate_passages(found.union(missed))
        ordered = passages.repartition(*DOCUMENT_KEYS).sortWithinPartitions(
            *DOCUMENT_KEYS, "start"
        )
        passages = ordered.mapInArrow(self._absorb_overhangs, passages.schema)
        identity = 1 - F.col("n_edits") / F.col("n_words")
        return passages.drop("doc", "first_word").withColumn("identity", identity)

    def _passages(self, chains: DataFrame, texts: DataFrame) -> DataFrame:
        chains = materialize_with_row_ids(chains)
        schema = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
        return materialize_to_parquet(
            self._with_excerpts(chains, texts).mapInArrow(self._align, schema)
        )

    def _hidden_passages(
        self,
        shared_runs: DataFrame,
        found_passages: DataFrame,
        texts: DataFrame,
        text_bytes: int,
    ) -> DataFrame:
        """Search all earlier documents for passages around seeds not covered by ``found_passages``.

        Seed contexts overlap and can total many times the corpus size. They are therefore shuffled
        in waves partitioned by seed, and only the selected sources are retained after each wave.
        """
        span = F.struct("first_word", "n_words")
        spans = found_passages.groupBy(*DOCUMENT_KEYS).agg(
            F.collect_list(span).alias("spans")
        )
        runs_with_spans = shared_runs.join(spans, DOCUMENT_KEYS, "left")
        occurrences = _find_seed_occurrences(
            shared_runs,
            materialize_to_parquet(
                runs_with_spans.mapInArrow(self._open_seeds, _OPEN_SEEDS)
            ),
        )
        context_bytes = (
            occurrences.count() * 4 * (self.seed_words + 2 * self._rule.reach)
        )
        n_waves = (
            math.ceil(context_bytes / max(_WAVE_TEXTS * text_bytes, _MIN_WAVE_BYTES))
            or 1
        )
        wave = F.pmod(F.xxhash64("seed"), n_waves)
        wave_sources = [
            self._sources(occurrences.filter(wave == i), texts) for i in range(n_waves)
        ]
        by_document = reduce(DataFrame.union, wave_sources).groupBy(*DOCUMENT_KEYS)
        matches = by_document.agg(F.collect_list("match").alias("matches"))
        return self._passages(matches.mapInArrow(self._chain_chosen, _CHAINS), texts)

    def _sources(self, occurrences: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the best ``match`` for each uncovered seed occurrence that lies in a passage."""
        # Sort descending so an uncovered occurrence precedes its duplicate source-only entry.
        occurrence = F.struct("at", "seed", "n_open", "follows", "inner")
        descending = F.sort_array(F.collect_list(occurrence), asc=False).alias("places")
        joined = _join_document_lists(
            texts,
            occurrences.groupBy(*DOCUMENT_KEYS).agg(descending),
            "places",
            _ROW_BYTES,
        )
        match = F.struct("source", "source_crc32", "at", "source_at", "n_words")
        return materialize_to_parquet(
            self._in_tiles(
                joined.mapInArrow(self._in_context, _SEEDS_IN_CONTEXT), occurrences
            )
            .repartition("seed")
            .sortWithinPartitions("seed", *DOCUMENT_KEYS, "at")
            .mapInArrow(partial(choose_sources, self._rule), SOURCES_SCHEMA)
            .groupBy(*DOCUMENT_KEYS, "at")
            .agg(F.min_by(match, F.struct(-F.col("n_words"), match)).alias("match"))
        )

    def _in_tiles(self, contexts: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Hash a frequent seed's occurrences into blocks and salt ``seed`` for each block pair.

        ``inner`` occurrences, the majority in boilerplate or in a run of one repeated word, need
        not be compared with each other. They get separate blocks, paired only with outer blocks.
        """

        def count_occurrences(inner_flag: int) -> Column:
            # An uncovered occurrence usually appears a second time, as a source.
            has_flag = F.col("inner") == inner_flag
            is_uncovered = F.col("n_open") > 0
            return F.greatest(
                F.count_if(has_flag & is_uncovered),
                F.count_if(has_flag & ~is_uncovered),
            )

        def count_blocks(count_column: str) -> Column:
            n_blocks = F.greatest(
                F.ceil(2 * F.col(count_column) / self.tile_size), F.lit(1)
            )
            return n_blocks.alias(f"{count_column}_blocks")

        frequent_seeds = materialize_to_parquet(
            occurrences.groupBy("seed")
            .agg(
                count_occurrences(0).alias("outer"), count_occurrences(1).alias("inner")
            )
            .filter(F.col("outer") + F.col("inner") > self.tile_size)
            .select("seed", count_blocks("outer"), count_blocks("inner"))
        )
        n_outer = F.col("outer_blocks")
        n_inner = F.col("inner_blocks")
        is_inner = F.col("inner") > 0
        salt = F.xxhash64(*DOCUMENT_KEYS, "at")
        block = F.when(is_inner, n_outer + F.pmod(salt, n_inner)).otherwise(
            F.pmod(salt, n_outer)
        )
        n_eligible_blocks = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
        other_blocks = F.array_remove(
            F.sequence(F.lit(0), n_eligible_blocks - 1), block
        )
        tile_key = F.xxhash64(
            "seed", F.least(block, "other"), F.greatest(block, "other")
        )
        return (
            contexts.join(broadcast_if_small(frequent_seeds), "seed", "left")
            .withColumn("other", F.explode_outer(other_blocks))
            .withColumn(
                "seed", F.when(F.isnull("other"), F.col("seed")).otherwise(tile_key)
            )
            .drop("outer_blocks", "inner_blocks", "inner", "other")
        )

    def _open_seeds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield uncovered seeds that could belong to a passage, each with its first occurrence.

        Consecutive seeds form runs of up to ``min_words``. ``n_open`` is the number of words from
        a seed to the end of its run, and ``follows`` is 0 for the first seed of a run.
        """
        names = [field.split()[0] for field in _OPEN_SEEDS.split(",")]
        for batch in _batch_by_seed_count(batches, "plain"):
            row, position, n_seeds, source, crc32, source_position, seed, _ = (
                _extract_cross_document_runs(batch, "plain")
            )
            starts = row << 32 | position
            is_start = run_starts(starts - counts_to_bounds(n_seeds)[:-1])
            ends = np.maximum.reduceat(starts + n_seeds, np.flatnonzero(is_start))
            n_seeds = (
                n_seeds
                * self._rule.may_hold(starts[is_start], ends)[np.cumsum(is_start) - 1]
            )
            run, packed_pos = bounds_to_row_indices(
                counts_to_bounds(n_seeds)
            ), concat_ranges(starts, n_seeds)

            span_row, first_word, n_words = _flatten_struct_lists(batch["spans"])
            span_starts = span_row << 32 | first_word
            n_started = np.searchsorted(np.sort(span_starts), packed_pos, side="right")
            n_ended = np.searchsorted(
                np.sort(span_starts + n_words - self.seed_words), packed_pos
            )
            run, packed_pos = (
                run[n_started == n_ended],
                packed_pos[n_started == n_ended],
            )

            index = np.arange(len(packed_pos))
            offset = packed_pos - starts[run]
            gaps = run_starts(packed_pos - index)
            is_start = (
                index - np.maximum.accumulate(index * gaps)
            ) % self.min_words == 0
            last_pos = np.maximum.reduceat(packed_pos, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
            occurrence = [
                *(batch[name].take(row[run]) for name in DOCUMENT_KEYS),
                position[run] + offset,
            ]
            seeds = seed[run] + offset
            state = [
                seeds,
                last_pos - packed_pos + self.seed_words,
                1 - is_start,
                np.roll(seeds, 1),
            ]
            first_occurrence = [source[run], crc32[run], source_position[run] + offset]
            yield pa.record_batch([*occurrence, *state, *first_occurrence], names=names)

    def _in_context(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each seed occurrence in ``places`` with 32-bit hashes of its context words."""
        names = [field.split()[0] for field in _SEEDS_IN_CONTEXT.split(",")]
        offsets = np.arange(-self._rule.reach, self.seed_words + self._rule.reach)
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            hashes = np.maximum(words.hashes().astype(np.uint32), 1)
            occurrences = np.array(_flatten_struct_lists(batch["places"]))
            occurrences = occurrences[
                :, run_starts(occurrences[0]) | run_starts(occurrences[1])
            ]
            for chunk in split_by_size(
                np.full(occurrences.shape[1], len(offsets)), SLICE_BYTES
            ):
                row, position, *state = occurrences[:, chunk]
                window = position[:, None] + offsets
                context = hashes.take(words.bounds[row, None] + window, mode="clip")
                context *= (window >= 0) & (window < words.counts[row, None])
                packed = to_binary(
                    context.ravel(), np.arange(len(position) + 1) * len(offsets)
                )
                document_keys = [batch[name].take(row) for name in DOCUMENT_KEYS]
                yield pa.record_batch(
                    [*document_keys, position, *state, packed], names=names
                )

    def _chain_chosen(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Chain the ``matches``. Each lies in a passage, so nested matches are redundant."""
        for batch in batches:
            row, source, crc32, start, source_start, n_words = _flatten_struct_lists(
                batch["matches"]
            )
            order = np.lexsort((-n_words, start, row))
            selected = order[
                run_starts(np.maximum.accumulate((row << 32 | start + n_words)[order]))
            ]
            pairs = np.column_stack([row, source, crc32])[selected]
            spans = np.column_stack(
                [start, start + n_words, source_start, source_start + n_words]
            )[selected]
            documents = batch.select(DOCUMENT_KEYS).to_pylist()
            chains = [
                {
                    **documents[row],
                    "source": source,
                    "source_crc32": crc32,
                    "chain": chain,
                }
                for (row, source, crc32), matches in _group_matches_by_pair(
                    pairs, spans
                ).items()
                for chain in find_collinear_chains(matches, self.gap_cost)
            ]
            if chains:
                yield pa.RecordBatch.from_pylist(chains)

    def _chain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates_by_row = defaultdict(list)
            for (row, source, source_crc32), matches in self._matches(batch).items():
                for chain in find_collinear_chains(matches, self.gap_cost):
                    # Most short chains are boilerplate, which the second pass checks more cheaply.
                    if (
                        2 * sum(match.end - match.start for match in chain)
                        >= self.min_words
                    ):
                        candidates_by_row[row].append((source, source_crc32, chain))
            documents = batch.select(DOCUMENT_KEYS).to_pylist()
            selected = []
            for row, candidates in candidates_by_row.items():
                sources, crc32s, chains = zip(*sorted(candidates))
                for index in select_non_redundant_chains(
                    chains, self.min_words - self.seed_words
                ):
                    source_key = {
                        "source": sources[index],
                        "source_crc32": crc32s[index],
                    }
                    selected.append(
                        {**documents[row], **source_key, "chain": chains[index]}
                    )
            if selected:
                yield pa.RecordBatch.from_pylist(selected)

    def _matches(
        self, batch: pa.RecordBatch
    ) -> dict[tuple[int, int, int], list[Match]]:
        """Group matches by row and source, keeping pairs with enough matched words for a chain."""
        row, start, n_seeds, source, crc32, source_start, *_ = (
            _extract_cross_document_runs(batch, "numbered")
        )
        length = n_seeds + self.seed_words - 1
        order = np.lexsort((crc32, source, row))
        is_new_pair = (
            run_starts(row[order])
            | run_starts(source[order])
            | run_starts(crc32[order])
        )
        pair_id = np.cumsum(is_new_pair) - 1
        selected = order[
            2 * np.bincount(pair_id, length[order])[pair_id] >= self.min_words
        ]
        spans = np.column_stack(
            [start, start + length, source_start, source_start + length]
        )
        return _group_matches_by_pair(
            np.column_stack([row, source, crc32])[selected], spans[selected]
        )

    def _with_excerpts(self, chains: DataFrame, texts: DataFrame) -> DataFrame:
        """Join each chain to its surrounding text in the document (``own``) and the ``source``."""
        head = F.col("chain")[0]
        tail = F.element_at("chain", -1)
        margin = self._rule.reach

        def build_request(
            side: str, doc: str, crc32: str, start: Column, end: Column
        ) -> Column:
            request = F.struct(
                "row_id",
                F.lit(side).alias("side"),
                F.greatest(start - margin, F.lit(0)).alias("first_word"),
                (end + margin).alias("end_word"),
            )
            document_keys = (F.col(doc).alias("doc"), F.col(crc32).alias("text_crc32"))
            return F.struct(*document_keys, request.alias("request"))

        side_requests = F.array(
            build_request("own", *DOCUMENT_KEYS, head[0], tail[1]),
            build_request("source", "source", "source_crc32", head[2], tail[3]),
        )
        requests = (
            chains.select(
                F.inline(side_requests),
                F.shiftright("row_id", _REQUEST_BITS).alias("lot"),
            )
            .groupBy(*DOCUMENT_KEYS, "lot")
            .agg(F.collect_list("request").alias("requests"))
        )
        excerpts = _join_document_lists(
            texts, requests, "requests", _ROW_BYTES
        ).mapInArrow(
            _extract_excerpts,
            "row_id long, side string, first_word long, doc_id long, first_char long, text string",
        )
        excerpt = F.struct("doc_id", "first_word", "first_char", "text")
        # Excerpts are small but expensive to align, so fix the partition count regardless of size.
        excerpts = excerpts.repartition(
            get_shuffle_partitions(texts.sparkSession), "row_id"
        )
        excerpt_pairs = excerpts.groupBy("row_id").agg(
            *(
                F.first(F.when(F.col("side") == side, excerpt), ignorenulls=True).alias(
                    side
                )
                for side in ("own", "source")
            )
        )
        return excerpt_pairs.join(
            chains.select("row_id", *DOCUMENT_KEYS, "chain"), "row_id"
        ).select(
            *DOCUMENT_KEYS,
            "chain",
            "own.text",
            F.col("source.text").alias("source_text"),
            *(F.col(side).dropFields("text").alias(side) for side in ("own", "source")),
        )

    def _align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(dict.fromkeys(_PASSAGE_COLUMNS, pa.int64()))
        for batch in slice_batches(batches):
            rows = batch.select(["chain", *DOCUMENT_KEYS]).to_pylist()
            passages = []
            targets = list(_Excerpt.each(batch["text"], batch["own"]))
            sources, chains = (
                list(_Excerpt.each(batch["source_text"], batch["source"])),
                [],
            )
            for row, target, source in zip(rows, targets, sources):
                offsets = [target.first_word] * 2 + [source.first_word] * 2
                chains.append(
                    [
                        Match(*span)
                        for span in np.subtract(row["chain"], offsets).tolist()
                    ]
                )
            words = ([excerpt.words for excerpt in side] for side in (targets, sources))
            for index, match, n_edits in align_chains(*words, chains, self._rule):
                row, target = rows[index], targets[index]
                target_span = target.place(match.start, match.end)
                source_span = sources[index].place(match.source_start, match.source_end)
                metadata = (
                    target.first_word + match.start,
                    row["doc"],
                    row["text_crc32"],
                )
                passages.append(
                    (
                        *target_span,
                        *source_span,
                        match.end - match.start,
                        n_edits,
                        *metadata,
                    )
                )
            if passages:
                yield pa.record_batch(list(zip(*passages)), schema=schema)

    def _absorb_overhangs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a passage into the previous one if it adds fewer than ``seed_words`` words.

        The added words count as edits. Copies of a heavily quoted passage can share an adjacent
        word by chance, which should neither produce a second row nor be left uncovered.
        """
        merged = []
        for batch in batches:
            for passage in batch.to_pylist():
                if merged and all(
                    merged[-1][name] == passage[name] for name in DOCUMENT_KEYS
                ):
                    previous = merged[-1]
                    n_words = (
                        passage["first_word"]
                        + passage["n_words"]
                        - previous["first_word"]
                    )
                    n_added = n_words - previous["n_words"]
                    n_edits = previous["n_edits"] + n_added
                    if n_added < self.seed_words and n_edits <= self._rule.max_edits(
                        n_words
                    ):
                        previous.update(
                            end=passage["end"], n_words=n_words, n_edits=n_edits
                        )
                        continue
                merged.append(passage)
            yield pa.RecordBatch.from_pylist(merged[:-1], batch.schema)
            merged = merged[-1:]
        if merged:
            yield pa.RecordBatch.from_pylist(merged, batch.schema)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows of ``docs`` with the passages reported by ``find`` removed from the text.

    Null texts stay null, duplicate rows get the same result, and other columns are unchanged.
    """
    spans = materialize_to_parquet(
        passages.groupBy(F.struct("doc_id", "text_crc32").alias("document")).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.crc32("text").alias("text_crc32"),
    )
    rows = docs.select(join_key.alias("document"), F.struct("*").alias("row"))
    text = F.col("row.text")

    def build_state(retained_text: Column, offset: Column) -> Column:
        return F.struct(
            retained_text.alias("kept"), offset.cast("int").alias("reached")
        )

    def skip_span(acc: Column, span: Column) -> Column:
        gap_text = F.substr(text, acc["reached"] + 1, span["start"] - acc["reached"])
        offset = F.greatest(acc["reached"], span["end"])
        return build_state(F.concat(acc["kept"], gap_text), offset)

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["kept"], F.substr(text, acc["reached"] + 1))

    cleaned_text = F.aggregate(
        "spans", build_state(F.lit(""), F.lit(0)), skip_span, append_remainder
    )
    cleaned_row = F.col("row").withField("text", F.coalesce(cleaned_text, text))
    return (
        rows.join(spans, "document", "left")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _batch_by_seed_count(
    batches: Iterator[pa.RecordBatch], runs_column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has a bounded number of seeds in ``runs_column``."""
    for batch in batches:
        row, _, n_seeds, *_ = _flatten_struct_lists(batch[runs_column])
        seed_counts = np.bincount(row, n_seeds, len(batch)).astype(np.int64)
        yield from (
            batch[chunk] for chunk in split_by_size(seed_counts, SLICE_BYTES // 4)
        )


def _extract_cross_document_runs(
    batch: pa.RecordBatch, runs_column: str
) -> list[np.ndarray]:
    """Return the row indices and fields of the runs that first occur in another document."""
    row, _, _, source, source_crc32, *_ = columns = _flatten_struct_lists(
        batch[runs_column]
    )
    doc, crc32 = (batch[name].to_numpy()[row] for name in DOCUMENT_KEYS)
    is_cross_document = (source != doc) | (source_crc32 != crc32)
    return [column[is_cross_document] for column in columns]


def _find_seed_occurrences(
    shared_runs: DataFrame, uncovered_seeds: DataFrame
) -> DataFrame:
    """Return the occurrences of uncovered seeds that have candidate sources, plus those sources.

    A seed that follows another uncovered seed can skip sources preceded by that same seed, so each
    occurrence of a boilerplate line is needed once rather than once per word. An occurrence is
    ``inner`` if it follows its seed's most common predecessor and does not start a run.
    """
    previous, seed = F.col("previous"), F.col("seed")
    always_follows = (F.min("follows") > 0) & (F.min(previous) == F.max(previous))
    source_columns = dict(
        zip([*DOCUMENT_KEYS, "at"], ["source", "source_crc32", "source_at"])
    )
    target_seeds = materialize_to_parquet(
        uncovered_seeds.groupBy("seed").agg(
            F.mode(F.when(F.col("follows") > 0, previous), True).alias(
                "usual_previous"
            ),
            always_follows.alias("always_follows"),
            F.max("doc").alias("last_doc"),
            *(F.min(column).alias(name) for name, column in source_columns.items()),
        )
    )
    target_seed = F.struct("seed", "usual_previous", "always_follows", "last_doc")
    bucket = F.shiftright(seed, _CELL_BITS).alias("cell")
    buckets = target_seeds.groupBy(bucket).agg(
        F.collect_list(target_seed).alias("wanted")
    )
    start = F.col("start")
    offset = seed - F.col("start")
    bucket_range = (
        F.shiftright(end, _CELL_BITS) for end in (start, start + F.col("n_seeds") - 1)
    )
    later_occurrences = (
        shared_runs.select(*DOCUMENT_KEYS, F.inline("plain"))
        .withColumnRenamed("seed", "start")
        .withColumn("cell", F.explode(F.sequence(*bucket_range)))
        .join(buckets, "cell")
        .select(
            *DOCUMENT_KEYS, "at", "start", "n_seeds", "previous", F.inline("wanted")
        )
        .filter(offset.between(0, F.col("n_seeds") - 1))
        .withColumns(
            {"at": F.col("at") + offset, "previous": F.when(offset == 0, previous)}
        )
    )
    has_usual_predecessor = F.coalesce(previous, seed - 1).eqNullSafe(
        F.col("usual_previous")
    )
    sources = materialize_to_parquet(
        later_occurrences.unionByName(target_seeds, allowMissingColumns=True)
        .filter(
            ~(has_usual_predecessor & F.col("always_follows"))
            & (F.col("doc") <= F.col("last_doc"))
        )
        .select(
            *DOCUMENT_KEYS,
            "at",
            "seed",
            has_usual_predecessor.cast("long").alias("inner"),
        )
        .withColumns(dict.fromkeys(["n_open", "follows"], F.lit(0).cast("long")))
    )
    earliest = sources.groupBy("seed").agg(F.min("doc").alias("first_doc"))
    seeds_with_sources = (
        uncovered_seeds.join(
            earliest.join(target_seeds.select("seed", "usual_previous"), "seed"), "seed"
        )
        .filter(F.col("doc") >= F.col("first_doc"))
        .withColumn("inner", has_usual_predecessor.cast("long") * F.col("follows"))
    )
    return sources.union(
        materialize_to_parquet(seeds_with_sources.select(sources.columns))
    )


def _group_matches_by_pair(
    pairs: np.ndarray, spans: np.ndarray
) -> dict[tuple[int, int, int], list[Match]]:
    matches = defaultdict(list)
    for pair, span in zip(pairs.tolist(), spans.tolist()):
        matches[tuple(pair)].append(Match(*span))
    return matches


def _join_document_lists(
    texts: DataFrame, lists: DataFrame, column: str, entry_bytes: int
) -> DataFrame:
    """Join documents to their lists, broadcasting the lists if their estimated size is small."""
    lists = materialize_to_parquet(lists)
    row_bytes = _ROW_BYTES + F.size(column).cast("long") * entry_bytes
    can_broadcast = (
        lists.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= _MAX_BROADCAST_BYTES
    )
    return texts.join(F.broadcast(lists) if can_broadcast else lists, DOCUMENT_KEYS)


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into an array of row indices followed by one array per field."""
    row = bounds_to_row_indices(
        counts_to_bounds(lists.value_lengths().fill_null(0).to_numpy())
    )
    return [row, *(field.to_numpy() for field in lists.flatten().flatten())]


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical spans, keep the earliest source."""
    order = [
        "start",
        F.desc("end"),
        "source_doc_id",
        "n_edits",
        "source_start",
        "source_end",
    ]
    window = Window.partitionBy("doc_id", "text_crc32").orderBy(*order)
    max_end = F.zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        passages.withColumn("is_new", F.col("end") > max_end)
        .filter("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class _Excerpt:
    """Word hashes for part of a document, with each word's character offsets in the full text."""

    doc_id: int | None
    first_word: int
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def each(cls, texts: pa.Array, origins: pa.StructArray) -> Iterator["_Excerpt"]:
        words = split_words(texts)
        hashes = words.hashes()
        row = bounds_to_row_indices(words.bounds)
        starts, ends = (
            words.code_points(row, offsets) for offsets in (words.starts, words.ends)
        )
        for origin, span in zip(
            origins.to_pylist(), map(slice, words.bounds, words.bounds[1:])
        ):
            char_offsets = (
                offsets[span] + origin["first_char"] for offsets in (starts, ends)
            )
            yield cls(
                origin["doc_id"], origin["first_word"], hashes[span], *char_offsets
            )

    def place(self, start: int, end: int) -> tuple[int | None, int, int]:
        return self.doc_id, int(self.starts[start]), int(self.ends[end - 1])


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        row = bounds_to_row_indices(
            counts_to_bounds(batch["requests"].value_lengths().to_numpy())
        )
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        starts, ends = _byte_ranges(words, row, requests)
        metadata = (
            requests.drop_columns("end_word")
            .append_column("doc_id", batch["doc_id"].take(row))
            .append_column("first_char", pa.array(words.code_points(row, starts)))
        )
        for chunk in split_by_size(ends - starts, SLICE_BYTES):
            excerpts = [
                words.raw[start:end].tobytes()
                for start, end in zip(starts[chunk], ends[chunk])
            ]
            yield metadata[chunk].append_column("text", pa.array(excerpts, pa.string()))


def _byte_ranges(words: Words, text: np.ndarray, requests: pa.RecordBatch):
    first_word = words.bounds[text] + requests["first_word"].to_numpy()
    end_word = words.bounds[text] + np.minimum(
        requests["end_word"].to_numpy(), words.counts[text]
    )
    return words.starts[first_word], words.ends[end_word - 1]
