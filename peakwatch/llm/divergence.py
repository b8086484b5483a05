"""Measure how each source's term distribution diverges from others in the same language.

A *group* is one source in one language. Its smoothed probability for each of the language's ``V``
vocabulary terms is a fixed-point integer, ``p = 1 + floor(10^9 * (count + s) / (N + s * V))``,
where ``N`` is the group's total term count. Each term contributes ``floor((p - q)^2 / (p + q))``,
and the sum over all terms is the triangular discrimination (Topsoe, 2000): 0 for identical
distributions, and about two billion for disjoint ones. All arithmetic is exact, so results do not
depend on aggregation order.

Terms are shuffled as fixed-width ids from ``term_counts``; only reported terms are joined back to
their text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.llm.frames import broadcast_if_small
from peakwatch.llm.term_counts import TermCounts, count_terms
from peakwatch.sources.workspace import materialize_to_parquet

_SCALE = 10**9


@dataclass(frozen=True)
class DivergenceAudit:
    """Compares sources on terms found in at least ``min_documents`` documents of their language.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string. Texts are not truncated,
    rows are not deduplicated, and other columns are ignored regardless of name. A group without
    terms has a uniform distribution, a language with an empty vocabulary has distances of 0, and
    empty input produces an empty report. Ranking ties are broken by the byte order of ``item``.

    Each task compares about ``2 * tile_sources`` groups on ``tile_terms`` terms at a time. These
    two settings and ``digest_bits`` never affect the results.
    """

    min_documents: int = 10
    smoothing: int = 2
    digest_bits: int = 64
    tile_sources: int = 64
    tile_terms: int = 16_384

    def __post_init__(self) -> None:
        require_positive(**vars(self))
        require_between(1, 64, digest_bits=self.digest_bits)

    def profile(self, docs: DataFrame) -> "SourceProfiles":
        """Scan the texts once and materialize each group's term probabilities for reporting."""
        term_counts = count_terms(docs, self.min_documents, self.digest_bits)
        groups = materialize_to_parquet(
            _with_totals(term_counts).withColumn(
                "unseen", self._share(F.lit(0), "total")
            )
        )
        group_stats = groups.drop("lang", "source", "unseen")
        shares = term_counts.counts.join(
            broadcast_if_small(group_stats), "group_id"
        ).select(
            "lang_id",
            "group_id",
            "term_id",
            "n_sources",
            "n_terms",
            self._share(F.col("count"), "total").alias("p"),
            self._share(F.col("lang_count"), "lang_total").alias("q"),
        )
        return SourceProfiles(
            self, groups, materialize_to_parquet(shares), term_counts.vocabulary
        )

    def _share(self, count: Column, total_col: str) -> Column:
        # Use decimal: in a large corpus, a frequent term's count times a billion overflows 64 bits.
        scaled = (count + self.smoothing).cast("decimal(20, 0)") * _SCALE
        smoothed_total = F.col(total_col) + self.smoothing * F.col("n_terms")
        return 1 + _integer_divide(scaled, F.greatest(smoothed_total, F.lit(1)))


@dataclass(frozen=True)
class SourceProfiles:
    """Term distributions for each group in a corpus.

    Reports have the columns ``lang``, ``source``, ``item``, ``value`` and ``rank``.

    ``shares`` is sparse: it holds the group probability ``p`` and language probability ``q`` only
    for terms that occur in the group. All other terms use the ``unseen`` probability in ``groups``.
    """

    audit: DivergenceAudit
    groups: DataFrame
    shares: DataFrame
    vocabulary: DataFrame

    def report(self, top_terms: int = 10) -> DataFrame:
        """Union ``distances`` and ``overused_terms``, labeled "pair" and "term" in ``part``."""
        pairs = self.distances().withColumn("part", F.lit("pair"))
        terms = self.overused_terms(top_terms).withColumn("part", F.lit("term"))
        return pairs.unionByName(terms).select(
            "lang", "source", "part", "item", "value", "rank"
        )

    def distances(self) -> DataFrame:
        """Compute pairwise distances between sources within a language, ranked largest first."""
        members = self.groups.drop("lang", "source").withColumnRenamed("unseen", "p")
        n_slices = F.greatest(
            F.ceil(F.col("n_terms") / self.audit.tile_terms), F.lit(1)
        )
        n_blocks = F.ceil(F.col("n_sources") / self.audit.tile_sources)

        def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
            with_block = df.withColumn("block", F.pmod("group_id", n_blocks))
            exploded = with_block.withColumn(
                "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
            )
            tile = {
                "low": F.least("block", "other"),
                "high": F.greatest("block", "other"),
            }
            keys = ["lang_id", "slice", *tile]
            return (
                exploded.withColumns(tile)
                .select(*keys, "group_id", "p", *columns)
                .groupBy(keys)
            )

        members = members.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
        )
        shares = self.shares.withColumn(
            "slice", F.pmod(F.xxhash64("term_id"), n_slices)
        )
        pair_distances = (
            group_by_tile(members, "block", "other", "n_terms")
            .cogroup(group_by_tile(shares, "term_id"))
            .applyInArrow(
                _compute_tile_distances, "group_id long, other_id long, value long"
            )
            .groupBy("group_id", "other_id")
            .agg(F.sum("value").alias("value"))
        )
        other_sources = self.groups.select("group_id", "source").toDF(
            "other_id", "item"
        )
        return self._named(_with_rank(pair_distances.join(other_sources, "other_id")))

    def overused_terms(self, top_terms: int = 10) -> DataFrame:
        """Return each group's most overrepresented terms relative to its language."""
        require_positive(top_terms=top_terms)
        p, q = F.col("p"), F.col("q")
        score = _integer_divide((p - q) * (p - q), p + q).alias("value")
        scored = self.shares.filter(p > q).select("group_id", "term_id", score)
        # Term text only breaks ties, so each group's cutoff score can be computed without it.
        top_scores = _with_rank(scored, "term_id").filter(F.col("rank") <= top_terms)
        cutoffs = materialize_to_parquet(
            top_scores.groupBy("group_id").agg(F.min("value").alias("limit"))
        )
        candidates = scored.join(broadcast_if_small(cutoffs), "group_id")
        candidates = materialize_to_parquet(
            candidates.filter(F.col("value") >= F.col("limit")).drop("limit")
        )
        term_lookup = self.vocabulary.select("term_id", F.col("term").alias("item"))
        with_text = term_lookup.join(broadcast_if_small(candidates), "term_id")
        return self._named(_with_rank(with_text).filter(F.col("rank") <= top_terms))

    def _named(self, ranked: DataFrame) -> DataFrame:
        labeled = ranked.join(
            self.groups.select("group_id", "lang", "source"), "group_id"
        )
        return labeled.select("lang", "source", "item", "value", "rank")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _with_rank(df: DataFrame, tie_breaker: str = "item") -> DataFrame:
    window = Window.partitionBy("group_id").orderBy(F.desc("value"), tie_breaker)
    return df.withColumn("rank", F.row_number().over(window))


def _with_totals(term_counts: TermCounts) -> DataFrame:
    """Add each group's ``total`` and its language's total, vocabulary size and source count."""
    totals = term_counts.counts.groupBy("group_id").agg(F.sum("count").alias("total"))
    groups = term_counts.groups.join(totals, "group_id", "left").fillna({"total": 0})
    languages = groups.groupBy("lang_id").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    n_terms = term_counts.vocabulary.groupBy("lang_id").agg(
        F.count("*").alias("n_terms")
    )
    return groups.join(
        languages.join(n_terms, "lang_id", "left").fillna({"n_terms": 0}), "lang_id"
    )


def _compute_tile_distances(members: pa.Table, shares: pa.Table) -> pa.Table:
    """Compute partial distances between the groups of two blocks over one slice of terms.

    The first slice adds a baseline that treats every term as unseen in both groups, and each slice
    corrects it for its own terms. Terms absent from both blocks therefore need no computation.
    """
    members = members.sort_by("group_id")
    ids, unseen, block, other_block = (
        members[name].to_numpy() for name in ("group_id", "p", "block", "other")
    )
    terms, term_idx = np.unique(shares["term_id"].to_numpy(), return_inverse=True)
    probs = np.repeat(unseen[:, None], len(terms), axis=1)
    probs[np.searchsorted(ids, shares["group_id"].to_numpy()), term_idx] = shares[
        "p"
    ].to_numpy()
    n_unseen = members["n_terms"][0].as_py() * (members["slice"][0].as_py() == 0) - len(
        terms
    )

    pair_mask = np.triu(other_block[:, None] == block, k=1)
    distances = n_unseen * _chi_square_term(unseen[:, None], unseen)
    for row, row_mask in enumerate(pair_mask):
        distances[row, row_mask] += _chi_square_term(probs[row], probs[row_mask]).sum(
            axis=1
        )
    left, right = np.nonzero(pair_mask)
    pairs = {
        "group_id": ids[np.append(left, right)],
        "other_id": ids[np.append(right, left)],
    }
    return pa.table({**pairs, "value": np.tile(distances[pair_mask], 2)})


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
