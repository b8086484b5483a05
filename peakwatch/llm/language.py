"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. One logistic classifier per bit predicts that bit from hashed byte
n-grams. A text is assigned the language whose codeword is nearest to the predictions, which
tolerates a few bit errors, and bits with lower validation accuracy get less weight. A text that is
about equally close to two codewords is flagged as ambiguous.

Several tasks each train all bits on a partition of the sample, and Spark averages their weights.
Only the model is collected and broadcast: 2^18 weights for each of up to 63 bits, so 66 MB at most.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.functions.numeric import ColumnOrName, integer_divide
from peakwatch.llm.arrays import (
    counts_to_bounds,
    slice_batches,
    map_slices,
    bounds_to_row_indices,
    run_starts,
    to_lists,
)
from peakwatch.llm.frames import text_or_empty
from peakwatch.llm.output_codes import decode, design_codewords
from peakwatch.llm.words import split_words
from peakwatch.sources.workspace import materialize_to_parquet

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18

# Every byte produces four n-grams, so slices are smaller than usual.
_SLICE_BYTES = 1 << 17

# Word counts of the excerpts that augment each training text, so the model handles short texts.
_EXCERPT_WORDS = (1, 2, 3, 5, 8, 20)

_DOCS_PER_LEARNER = 250
_LEARNING_RATE = 2.0

# Every nth text of a language is held out of training to measure per-bit accuracy.
_VALIDATE_EVERY = 5


@dataclass(frozen=True)
class LanguageModel:
    """Holds ``codewords`` and ``accuracy`` by language and bit, ``weights`` by bit and n-gram."""

    languages: list[str]
    codewords: np.ndarray
    accuracy: np.ndarray
    weights: Broadcast

    def identify(self, text: ColumnOrName, min_lead: float = 0.5) -> Column:
        """Predict a text's ``lang``, with its ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

        A text is ambiguous if its score is less than ``min_lead`` above the runner-up's. Ties are
        broken by language name. If a text is null, empty or has no letters, or the model has no
        languages, the result is ``und`` with score 0 and not ambiguous. The prediction depends only
        on the text, which is never truncated, so identical texts get identical results.
        """
        require_between(0, 1, min_lead=min_lead)

        @F.arrow_udf("lang string, score double, runner_up string, ambiguous boolean")
        def nearest_codeword(texts: pa.Array) -> pa.Array:
            return map_slices(
                lambda chunk: self._identify(chunk, min_lead), texts, _SLICE_BYTES
            )

        return nearest_codeword(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        code_columns = {
            "codeword": _matrix_to_lists(self.codewords),
            "accuracy": _matrix_to_lists(self.accuracy),
        }
        languages = pa.table(
            {"lang": pa.array(self.languages, pa.string()), **code_columns}
        )
        weights = self.weights.value
        bits = pa.table(
            {"bit": np.arange(len(weights)), "weights": _matrix_to_lists(weights)}
        )
        spark.createDataFrame(languages).write.parquet(f"{path}/languages")
        spark.createDataFrame(bits).write.parquet(f"{path}/bits")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        languages = spark.read.parquet(f"{path}/languages").toArrow().sort_by("lang")
        bits = spark.read.parquet(f"{path}/bits").toArrow().sort_by("bit")

        def to_matrix(table: pa.Table, name: str, width: int) -> np.ndarray:
            return pc.list_flatten(table[name]).to_numpy().reshape(len(table), width)

        return cls(
            languages["lang"].to_pylist(),
            *(
                to_matrix(languages, name, len(bits))
                for name in ("codeword", "accuracy")
            ),
            spark.sparkContext.broadcast(to_matrix(bits, "weights", 1 << _BUCKET_BITS)),
        )

    def _identify(self, texts: pa.Array, min_lead: float) -> pa.StructArray:
        scores = decode(
            _extract_ngrams(texts).margins(self.weights.value),
            self.codewords,
            self.accuracy,
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        scores[~has_letter.to_numpy(zero_copy_only=False)] = -1
        # Two zero-score placeholders fill the top two ranks when too few languages qualify.
        names = pa.array([*self.languages, UNDETERMINED, None], pa.string())
        scores = np.pad(scores, ((0, 0), (0, 2)))
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        best_score, second_score = np.take_along_axis(scores, top_indices, axis=1).T
        has_runner_up = top_indices[:, 1] < len(self.languages)
        predictions = {
            "lang": names.take(top_indices[:, 0]),
            "score": best_score,
            "runner_up": names.take(pa.array(top_indices[:, 1], mask=~has_runner_up)),
            "ambiguous": has_runner_up & (best_score - second_score < min_lead),
        }
        return pa.record_batch(predictions).to_struct_array()


def train_language_model(
    docs: DataFrame, max_docs_per_language: int = 2_000, max_languages: int = 1_000
) -> LanguageModel:
    """Fit a model to ``text`` and ``lang``; other columns are ignored regardless of their names.

    Training uses at most ``max_docs_per_language`` full texts per language, sampled by hash, so it
    does not depend on ids or row order. Rows with a null ``lang`` are dropped, null texts are
    treated as empty, and texts are deduplicated within each language. Empty input gives a model
    with no languages. More than ``max_languages`` labels is likely a mistake and raises an error.
    """
    require_positive(
        max_docs_per_language=max_docs_per_language, max_languages=max_languages
    )
    labelled = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than max_languages = {max_languages} values")
    codewords = design_codewords(len(doc_counts))
    weights = np.zeros((codewords.shape[1], 1 << _BUCKET_BITS), np.float32)
    broadcast = docs.sparkSession.sparkContext.broadcast
    if len(doc_counts) < 2:
        return LanguageModel(
            list(doc_counts), codewords, np.ones(codewords.shape), broadcast(weights)
        )

    sample = materialize_to_parquet(
        _sample_per_language(labelled, doc_counts, max_docs_per_language)
    )
    is_validation = F.col("rank") % _VALIDATE_EVERY == 0
    n_learners = math.ceil(
        min(max(doc_counts.values()), max_docs_per_language) / _DOCS_PER_LEARNER
    )
    averaged = _train_averaged_weights(
        sample.filter(~is_validation), codewords, n_learners
    ).toArrow()
    weights[:, averaged["bucket"].to_numpy()] = [
        bit.to_numpy() for bit in averaged.columns[1:]
    ]
    broadcast_weights = broadcast(weights)
    accuracy = _bit_accuracy(sample.filter(is_validation), codewords, broadcast_weights)
    return LanguageModel(list(doc_counts), codewords, accuracy, broadcast_weights)


class _Ngrams(NamedTuple):
    """Sparse features: each text's distinct n-gram ``buckets`` and L2-normalised ``values``."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute the log-odds of each bit for each text."""
        margins = np.zeros((len(self.bounds) - 1, len(weights)))
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        for bit, bit_weights in enumerate(weights):
            terms = bit_weights.take(self.buckets) * self.values
            margins[nonempty_rows, bit] = np.add.reduceat(
                terms, self.bounds[nonempty_rows]
            )
        return margins


def _extract_ngrams(texts: pa.Array) -> _Ngrams:
    """Extract hashed byte n-grams from the lowercased words, each followed by one separator.

    Values are square roots of relative frequencies, so a repeated line cannot dominate the vector.
    """
    words = split_words(texts, digits=False)
    keep_mask = words.folded != 0
    keep_mask[words.ends] = True
    bounds = counts_to_bounds(words.ends - words.starts + 1)[words.bounds]
    byte_values = words.folded[keep_mask].astype(np.uint32)
    text_idx = bounds_to_row_indices(bounds)
    key_dtype = np.promote_types(
        np.uint32, np.min_scalar_type(len(texts) << _BUCKET_BITS)
    )
    prefix = text_idx.astype(key_dtype) << _BUCKET_BITS
    ngrams = np.zeros_like(byte_values)
    keys = []
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        # Build each n-gram by appending a byte to the preceding (n-1)-gram of the same text.
        ngrams = np.roll(ngrams, 1) << 8
        ngrams[bounds[bounds < len(ngrams)]] = 0
        ngrams |= byte_values
        hashes = (ngrams + np.uint32(size)) * np.uint32(
            0x9E3779B1 + 2 * size * 0x01000193
        )
        keys.append(prefix | hashes >> (32 - _BUCKET_BITS))
    keys = np.sort(np.concatenate(keys))
    key_starts = np.flatnonzero(run_starts(keys))
    row_idx = keys[key_starts] >> _BUCKET_BITS
    buckets = keys[key_starts] & ((1 << _BUCKET_BITS) - 1)
    frequencies = (
        np.diff(key_starts, append=len(keys))
        / (_MAX_NGRAM_LENGTH * np.diff(bounds))[row_idx]
    )
    row_bounds = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    return _Ngrams(
        buckets.astype(np.intp), np.sqrt(frequencies, dtype=np.float32), row_bounds
    )


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], max_docs: int
) -> DataFrame:
    """Sample each language's distinct texts by lowest hash; ``label`` is the language index."""
    # Prefilter to about 1.5x the sample size to bound the number of texts shuffled.
    limits = [
        min(2**63 * 3 * max_docs // (2 * count), 2**63 - 1)
        for count in doc_counts.values()
    ]
    languages = pa.table(
        {"lang": list(doc_counts), "label": range(len(doc_counts)), "limit": limits}
    )
    rank_window = Window.partitionBy("label").orderBy("draw")
    return (
        labelled.join(
            F.broadcast(labelled.sparkSession.createDataFrame(languages)), "lang"
        )
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
        .filter(F.col("draw") <= F.col("limit"))
        .select("label", "draw", "text")
        .dropDuplicates(["label", "draw"])
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= max_docs)
    )


def _generate_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, _Ngrams]]:
    """Yield labels and n-gram features for the sampled texts, each followed by its excerpts."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        texts = []
        for text, text_hash in zip(
            batch["text"].to_pylist(), batch["draw"].to_pylist()
        ):
            words = text.split()
            starts = (
                text_hash % max(len(words) - size + 1, 1) for size in _EXCERPT_WORDS
            )
            excerpts = (
                words[start : start + size]
                for start, size in zip(starts, _EXCERPT_WORDS)
            )
            texts += [text, *map(" ".join, excerpts)]
        labels = np.repeat(batch["label"].to_numpy(), 1 + len(_EXCERPT_WORDS))
        yield labels, _extract_ngrams(pa.array(texts, pa.string()))


def _train_averaged_weights(
    sample: DataFrame, codewords: np.ndarray, n_learners: int
) -> DataFrame:
    """Train in parallel and average weights per ``bucket`` and bit, weighted by ``evidence``."""
    partition_id = integer_divide(F.col("rank") - 1, _DOCS_PER_LEARNER).cast("int")
    schema = "bucket long, evidence double, weights array<float>"
    sums = (
        F.sum(F.col("weights")[bit] * F.col("evidence"))
        for bit in range(codewords.shape[1])
    )
    means = ((total / F.sum("evidence")).cast("float") for total in sums)
    return (
        sample.repartitionById(n_learners, partition_id)
        .sortWithinPartitions("rank", "label")
        .mapInArrow(partial(_train_adagrad, codewords), schema)
        .groupBy("bucket")
        .agg(*(mean.alias(f"bit_{bit}") for bit, mean in enumerate(means)))
    )


def _train_adagrad(
    codewords: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one AdaGrad epoch on each bit's logistic loss; ``evidence`` sums squared gradients."""
    signs = codewords.astype(np.float32)
    weights = np.zeros((1 << _BUCKET_BITS, signs.shape[1]), np.float32)
    squared_grad_sum = np.zeros(len(weights), np.float32)
    for labels, ngrams in _generate_examples(batches):
        for sign, row_slice in zip(
            signs[labels], map(slice, ngrams.bounds, ngrams.bounds[1:])
        ):
            buckets = ngrams.buckets[row_slice]
            values = ngrams.values[row_slice]
            current = weights.take(buckets, axis=0)
            errors = (sign - np.tanh(np.einsum("n,nb->b", values, current) / 2)) / 2
            squared_grad_sum[buckets] += values**2 * np.mean(errors**2)
            steps = _LEARNING_RATE * values / np.sqrt(squared_grad_sum[buckets] + 0.05)
            weights[buckets] = current + steps[:, None] * errors
    seen = np.flatnonzero(squared_grad_sum)
    columns = [
        seen,
        squared_grad_sum[seen].astype(float),
        _matrix_to_lists(weights[seen]),
    ]
    yield pa.record_batch(columns, names=["bucket", "evidence", "weights"])


def _bit_accuracy(
    sample: DataFrame, codewords: np.ndarray, weights: Broadcast
) -> np.ndarray:
    """Compute each bit's accuracy per language, with Laplace (add-one) smoothing."""

    def evaluate_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, ngrams in _generate_examples(batches):
            is_correct = ngrams.margins(weights.value) * codewords[labels] > 0
            yield pa.record_batch(
                {"label": labels, "bits": _matrix_to_lists(is_correct)}
            )

    accuracy_df = (
        sample.mapInArrow(evaluate_bits, "label long, bits array<boolean>")
        .select("label", F.posexplode("bits").alias("bit", "is_right"))
        .groupBy("label", "bit")
        .agg((F.count_if("is_right") + 1) / (F.count("*") + 2))
    )
    accuracy = np.full(codewords.shape, 0.5)
    for label, bit, bit_accuracy in accuracy_df.collect():
        accuracy[label, bit] = bit_accuracy
    return accuracy


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
