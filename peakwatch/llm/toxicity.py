"""A sentence-level toxicity classifier trained on document labels (multiple-instance learning).

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a probability
from its cues (word and word-prefix features), and a noisy-or combines them:

    P(document) = 1 - (1 - leak) * product of (1 - P(sentence))

Maximising the likelihood of the document labels attributes them to individual sentences, so the
model can also locate toxic sentences. A sentence without cues has probability 0, so length alone
does not make a clean text toxic; the leak term accounts for labels that no sentence explains. If
the labels show occasional benign use of a cue in long texts, the model learns to discount it there.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions.numeric import ColumnOrName
from peakwatch.llm.arrays import (
    from_lists,
    slice_batches,
    map_slices,
    bounds_to_row_indices,
    run_starts,
    to_lists,
)
from peakwatch.llm.frames import text_digest
from peakwatch.llm.words import Words, split_words
from peakwatch.sources.workspace import materialize

# Word prefixes of these byte lengths are also features, so that a stem matches its inflections.
_PREFIX_BYTES = (4, 5, 6, 7)

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))

# A cue needs this minimum lift in toxic documents and a G-statistic significant at p = 0.0001.
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 15.14

# The log-odds of a sentence whose cues have zero weight, in a document of typical length.
_BIAS = -8.0
_TYPICAL_SENTENCES = 32

# Cap the leak so a text without cues is never classed as toxic, even with many unexplained labels.
_MAX_LEAK_LOG_ODDS = -1.0

_COUNTING_BYTES = 2 << 20
_N_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or model in which a sentence's log-odds increase by the ``weights`` of its ``cues``.

    The log-odds decrease by ``dilution`` times the log of the document's sentence count.
    """

    cues: list[int]
    weights: list[float]
    dilution: float
    leak: float

    def assess(self, text: ColumnOrName, min_sentence_score: float = 0.5) -> Column:
        """Return a struct with the text's ``score`` from 0 to 1 and its flagged ``sentences``.

        Each sentence has a ``score`` and zero-based ``start`` and ``end`` (exclusive) character
        offsets. Scores depend only on the text; a null or empty text gets the leak probability.
        """

        @F.arrow_udf(
            "score double, sentences array<struct<start: long, end: long, score: double>>"
        )
        def noisy_or(texts: pa.Array) -> pa.Array:
            return map_slices(
                lambda chunk: self._assess(chunk, min_sentence_score), texts
            )

        return noisy_or(text)

    def keep_clean(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows whose toxicity score is below the threshold, unchanged."""
        return docs.filter(self.assess("text")["score"] < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        schema = "cues array<long>, weights array<double>, dilution double, leak double"
        spark.createDataFrame([asdict(self)], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(**spark.read.parquet(path).first().asDict())

    def _assess(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        words = split_words(texts)
        features = _extract_sentence_features(words, pa.array(self.cues, pa.int64()))
        matched, inverse = np.unique(features.hit_sentence, return_inverse=True)
        prior = (
            _BIAS
            - self.dilution
            * _log_sentence_counts(features, len(texts))[features.text[matched]]
        )
        hazards = np.logaddexp(
            0, prior + np.bincount(inverse, np.array(self.weights)[features.hit_cue])
        )
        doc_hazards = np.bincount(features.text[matched], hazards, len(texts))

        scores = _hazard_to_probability(hazards)
        flagged = matched[scores >= min_sentence_score]
        text_idx = features.text[flagged]
        sentences = pa.record_batch(
            {
                "start": words.code_points(
                    text_idx, words.starts[features.bounds[flagged]]
                ),
                "end": words.code_points(
                    text_idx, words.ends[features.bounds[flagged + 1] - 1]
                ),
                "score": scores[scores >= min_sentence_score],
            }
        )
        bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pa.record_batch(
            {
                "score": 1 - (1 - self.leak) * np.exp(-doc_hazards),
                "sentences": to_lists(sentences.to_struct_array(), bounds),
            }
        ).to_struct_array()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_label: int = 20_000,
    max_hits: int = 2_000_000,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses a hash-based sample of up to ``max_docs_per_label`` ids per label, reweighted to
    the original class proportions. Spark selects every statistically significant cue and matches
    it against the sampled sentences. Only those hits, for as many documents as fit in ``max_hits``,
    are collected to the driver to fit the non-negative weights. ``penalty`` regularises rare cues.

    Labels with a null id or value are ignored, an id with both labels is toxic, and texts are
    deduplicated within each label. Other columns are ignored regardless of name. Empty inputs or
    single-class examples produce a model without cues, which flags nothing as toxic.
    """
    require_positive(max_docs_per_label=max_docs_per_label, max_hits=max_hits)
    examples = _sample_examples(docs, labels, max_docs_per_label)
    cues = _select_toxic_cues(examples)
    weights, dilution, leak = _fit(
        _collect_bags(examples, cues, max_hits), len(cues), penalty
    )
    is_active = weights > 0
    return ToxicityModel(
        cues.filter(is_active).to_pylist(), weights[is_active].tolist(), dilution, leak
    )


class _SentenceFeatures(NamedTuple):
    """Each sentence's word ``bounds`` and ``text`` index, and the distinct (sentence, cue) hits."""

    bounds: np.ndarray
    text: np.ndarray
    hit_sentence: np.ndarray
    hit_cue: np.ndarray


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return integer word and prefix features, and the index of each feature's source word."""
    features = [words.hashes()]
    word_idx = [np.arange(len(words.starts))]
    prefixes = words.prefixes(max(_PREFIX_BYTES))
    lengths = words.ends - words.starts
    for size in _PREFIX_BYTES:
        word_idx.append(np.flatnonzero(lengths >= size))
        features.append(prefixes[word_idx[-1]] & np.uint64((1 << 8 * size) - 1))
    return np.concatenate(features).view(np.int64), np.concatenate(word_idx)


def _extract_sentence_features(words: Words, cues: pa.Array) -> _SentenceFeatures:
    is_start = np.zeros(len(words.starts) + 1, bool)
    is_start[0] = True
    is_start[
        np.searchsorted(words.starts, np.flatnonzero(_ENDS_SENTENCE[words.raw]))
    ] = True
    bounds = np.flatnonzero(is_start)
    features, word_idx = _extract_features(words)
    cue_idx = pc.index_in(features, cues).fill_null(-1).to_numpy()
    sentence_idx = np.searchsorted(bounds, word_idx[cue_idx >= 0], side="right") - 1
    hits = np.unique(sentence_idx << 32 | cue_idx[cue_idx >= 0])
    text_idx = np.searchsorted(words.bounds, bounds[:-1], side="right") - 1
    return _SentenceFeatures(bounds, text_idx, hits >> 32, hits & 0xFFFFFFFF)


def _log_sentence_counts(sentences: _SentenceFeatures, n_texts: int) -> np.ndarray:
    counts = np.bincount(sentences.text, minlength=n_texts)
    return np.log(np.maximum(counts, 1) / _TYPICAL_SENTENCES)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_docs_per_label: int
) -> DataFrame:
    valid_labels = materialize(
        labels.select(
            F.col("doc_id").cast("long"),
            (F.col("toxic").cast("int") > 0).alias("toxic"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    label_counts = dict(valid_labels.groupBy("toxic").count().collect())

    def sample(label: bool) -> DataFrame:
        weight = F.lit(max(label_counts.get(label, 0) / max_docs_per_label, 1.0))
        hash_ordered = valid_labels.filter(F.col("toxic") == label).orderBy(
            F.xxhash64("doc_id")
        )
        return hash_ordered.limit(max_docs_per_label).withColumn("weight", weight)

    sampled = F.broadcast(sample(True).union(sample(False)))
    return materialize(
        docs.select("doc_id", "text")
        .join(sampled, "doc_id")
        .groupBy(text_digest().alias("key"), "toxic", "weight")
        .agg(F.first("text").alias("text"))
    )


def _select_toxic_cues(examples: DataFrame) -> pa.Array:
    """Select features significantly more common in toxic documents, counting words once per text."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _COUNTING_BYTES):
            words = split_words(batch["text"])
            features, word_idx = _extract_features(words)
            text_idx = bounds_to_row_indices(words.bounds)
            is_first = np.zeros(len(words.starts), bool)
            is_first[
                np.unique(words.hashes() + text_idx.view(np.uint64), return_index=True)[
                    1
                ]
            ] = True
            features = features[is_first[word_idx]]
            word_idx = word_idx[is_first[word_idx]]
            cues, inverse, totals = np.unique(
                features, return_inverse=True, return_counts=True
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx[word_idx]]
            n_toxic = np.bincount(inverse[is_toxic], minlength=len(cues))
            yield pa.record_batch(
                {"cue": cues, "toxic": n_toxic, "clean": totals - n_toxic}
            )

    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    partial_counts = examples.select("text", "toxic").mapInArrow(
        count_features, "cue long, toxic long, clean long"
    )
    counts = materialize(partial_counts.groupBy("cue").agg(*sums))
    total_toxic, total_clean = counts.agg(*sums).first()
    if not (total_toxic and total_clean):
        return pa.array([], pa.int64())
    n_toxic, n_clean = F.col("toxic"), F.col("clean")

    def g_test_term(observed: Column, total: int) -> Column:
        expected = (n_toxic + n_clean) * (total / (total_toxic + total_clean))
        return F.zeroifnull(2 * observed * F.log(observed / expected))

    g_statistic = g_test_term(n_toxic, total_toxic) + g_test_term(n_clean, total_clean)
    has_min_lift = n_toxic / total_toxic >= _MIN_LIFT * n_clean / total_clean
    selected = counts.filter(has_min_lift & (g_statistic >= _MIN_EVIDENCE))
    return selected.select("cue").toArrow()["cue"].combine_chunks().sort()


def _collect_bags(examples: DataFrame, cues: pa.Array, max_hits: int) -> pa.Table:
    """Collect each example's label, weight, log length and hits (``sentences`` and ``cues``)."""

    def find_slice_hits(texts: pa.Array) -> pa.StructArray:
        features = _extract_sentence_features(split_words(texts), cues)
        bounds = np.searchsorted(
            features.text[features.hit_sentence], np.arange(len(texts) + 1)
        )
        hits = [
            to_lists(features.hit_sentence, bounds),
            to_lists(features.hit_cue, bounds),
        ]
        fields = [*hits, _log_sentence_counts(features, len(texts))]
        return pa.StructArray.from_arrays(fields, ["sentences", "cues", "log_length"])

    @F.arrow_udf("sentences array<long>, cues array<long>, log_length double")
    def find_hits(texts: pa.Array) -> pa.Array:
        return map_slices(find_slice_hits, texts)

    key_cols = ["key", "toxic"]
    bags = examples.withColumn("hits", find_hits("text"))
    bags = materialize(bags.select(*key_cols, "weight", "hits.*"))
    cumulative_hits = F.sum(F.size("cues")).over(Window.orderBy(*key_cols))
    within_limit = bags.select(*key_cols, cumulative_hits.alias("so_far")).filter(
        F.col("so_far") <= max_hits
    )
    collected = bags.join(F.broadcast(within_limit), key_cols, "left_semi").toArrow()
    return collected.sort_by([(name, "ascending") for name in key_cols])


def _fit(
    bags: pa.Table, n_cues: int, penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit the weights, dilution and leak by maximising penalised likelihood with projected Adam."""
    is_toxic = bags["toxic"].to_numpy()
    sample_weight = bags["weight"].to_numpy()
    if not is_toxic.any():
        return np.zeros(n_cues), 0.0, 0.0
    (hit_sentences, bounds), (cue_idx, _) = (
        from_lists(bags[name].combine_chunks()) for name in ("sentences", "cues")
    )
    is_start = run_starts(hit_sentences) | run_starts(bounds_to_row_indices(bounds))
    sentence_idx = np.cumsum(is_start) - 1
    bag_idx = bounds_to_row_indices(bounds)[is_start]
    log_length = bags["log_length"].to_numpy()[bag_idx]

    def compute_gradient(
        weights: np.ndarray, dilution: float, leak_log_odds: float
    ) -> np.ndarray:
        # A sentence's hazard is -log(1 - probability); hazards are additive under a noisy-or.
        logits = (
            _BIAS - dilution * log_length + np.bincount(sentence_idx, weights[cue_idx])
        )
        hazards = np.logaddexp(0, logits)
        leak = np.logaddexp(0, leak_log_odds)
        totals = leak + np.bincount(bag_idx, hazards, len(is_toxic))
        grad_totals = sample_weight * np.where(
            is_toxic, np.exp(-totals) / np.expm1(-totals), 1
        )
        grad_logits = grad_totals[bag_idx] * _hazard_to_probability(hazards)
        # Apply an L2 penalty to each cue's standalone hazard.
        cue_hazards = np.logaddexp(0, _BIAS + weights)
        grad_weights = np.bincount(cue_idx, grad_logits[sentence_idx], n_cues)
        grad_scalars = [
            dilution - grad_logits @ log_length,
            grad_totals.sum() * _hazard_to_probability(leak),
        ]
        return np.append(
            grad_weights + penalty * cue_hazards * _hazard_to_probability(cue_hazards),
            grad_scalars,
        )

    parameters = np.append(np.full(n_cues, -1 - _BIAS), [0, -4])
    avg_grad = avg_sq_grad = 0
    for learning_rate in np.linspace(0.2, 0, _N_STEPS, endpoint=False):
        grad = compute_gradient(parameters[:-2], *parameters[-2:])
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.9 * avg_sq_grad + 0.1 * grad**2
        parameters -= learning_rate * avg_grad / (np.sqrt(avg_sq_grad) + 1e-8)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
        parameters[-1] = min(parameters[-1], _MAX_LEAK_LOG_ODDS)
    leak = _hazard_to_probability(np.logaddexp(0, parameters[-1]))
    return parameters[:-2], float(parameters[-2]), float(leak)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)
