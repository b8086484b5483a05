"""Test the noisy-OR toxicity classifier on held-out documents. The insults are synthetic."""

import math
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from peakwatch.llm import jobs, toxicity
from peakwatch.llm.toxicity import ToxicityModel, train_toxicity
from tests.llm.corpus import documents, generate_text, read, count_rows, words_of

INSULTS = ["zorp", "quux", "snorkish", "snorking", "snorker"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    vocabulary = generate_text(0, 300).split()

    def make_text(is_toxic):
        words = rng.choices(vocabulary, k=rng.randint(20, 200))
        for _ in range(is_toxic * rng.randint(1, 2)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        return " ".join(words)

    true_labels = [doc_id % 5 == 0 for doc_id in range(600)]
    noisy_labels = [
        (doc_id, int(toxic or doc_id % 97 == 1))
        for doc_id, toxic in enumerate(true_labels)
    ]
    labels_df = spark.createDataFrame(noisy_labels, "doc_id long, toxic int")
    return train_toxicity(
        documents(spark, map(make_text, true_labels)), labels_df, max_docs_per_label=300
    )


def assess(spark, model, text):
    return documents(spark, [text]).select(model.assess("text")).first()[0]


def test_locates_toxic_sentences_from_document_labels(spark, model):
    text = f"{generate_text(0, 270)} Él es un ZORP, sí! {generate_text(0, 90)}\nWhat snorkery"
    score, sentences = assess(spark, model, text)
    flagged_texts = [text[start:end] for start, end, _ in sentences]
    assert flagged_texts == ["Él es un ZORP, sí", "What snorkery"]
    first_score, second_score = (sentence.score for sentence in sentences)
    assert score == pytest.approx(
        1 - (1 - model.leak) * (1 - first_score) * (1 - second_score)
    )
    assert score > 0.95


@pytest.mark.parametrize(
    "text", [None, "", "...", generate_text(0, 300) * 200], ids=range(4)
)
def test_clean_texts_of_any_length_score_low(spark, model, text):
    score, sentences = assess(spark, model, text)
    assert 0 <= score < 0.05 and sentences == []


def test_scores_match_reference_noisy_or(spark):
    stem_weights = {"zorp": 7.0, "snork": 4.0, "snor": 2.5}
    cues = [int.from_bytes(stem.encode(), "little") for stem in stem_weights]
    fixed_model = ToxicityModel(
        cues, list(stem_weights.values()), dilution=0.5, leak=0.1
    )
    text = f"{generate_text(0, 40)} Zorp, zorping snorker! Just snoring?\nazorp zor. {generate_text(1, 9)} zorp"
    sentences = [
        words for part in re.split(r"[.!?\n]", text) if (words := words_of(part))
    ]
    p_clean = 1 - fixed_model.leak
    for words in sentences:
        if weights := [
            stem_weights[stem]
            for stem in stem_weights
            if any(w.startswith(stem) for w in words)
        ]:
            p_clean /= 1 + math.exp(
                sum(weights) - 8 - 0.5 * math.log(len(sentences) / 32)
            )
    assert assess(spark, fixed_model, text).score == pytest.approx(1 - p_clean)


def test_selects_all_cues_with_sufficient_evidence(spark):
    vocabularies = [" ".join(f"{letter}{n:08}" for n in range(6000)) for letter in "ct"]
    rows = [(vocabularies[toxic], bool(toxic)) for toxic in (0, 1)] * 12
    assert (
        len(toxicity._select_toxic_cues(spark.createDataFrame(rows, ["text", "toxic"])))
        > 6000
    )


def test_saved_model_round_trips_and_filters_toxic_documents(spark, tmp_path, model):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert loaded_model == model
    clean_df = loaded_model.keep_clean(
        documents(spark, ["You quux.", "Good day.", None])
    )
    assert set(count_rows(clean_df, "doc_id")) == {(1,), (2,)}


def test_job_scores_every_row(spark, corpus_dir):
    rows = jobs.toxicity_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read(corpus_dir, "documents", "doc_id"))
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        in_holdout_bucket = zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        assert row.held_out == (in_holdout_bucket and row.doc_id is not None)


def test_held_out_labels_do_not_leak_into_training(spark, samples):
    data_dir = str(samples / "sf0.1")
    docs_df, labels_df = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    trained_model = jobs.toxicity_model(
        docs_df, labels_df.withColumn("toxic", flipped_label)
    )
    test_df = docs_df.join(labels_df.filter(is_held_out), "doc_id")
    confusion_matrix = count_rows(
        test_df.select(
            "toxic", trained_model.assess("text")["score"] >= jobs.TOXIC_SCORE
        )
    )
    assert confusion_matrix[1, True] > 10 * max(
        confusion_matrix[1, False], confusion_matrix[0, True]
    )


def test_fit_converges_to_local_minimum_of_reference_loss():
    rng, rows, penalty = random.Random(0), [], 0.5
    for _ in range(300):
        hits = sorted(
            {(rng.randrange(4), rng.randrange(4)) for _ in range(rng.randrange(4))}
        )
        true_p_clean = 0.99 * math.prod([0.2, 0.4, 0.6, 0.8][cue] for _, cue in hits)
        features = {
            "sentences": [sentence_id for sentence_id, _ in hits],
            "cues": [cue for _, cue in hits],
        }
        label = {"toxic": rng.random() > true_p_clean, "weight": rng.choice([1.0, 2.0])}
        rows.append({**features, **label, "log_length": rng.uniform(-1, 1)})

    def softplus(logit):
        return math.log1p(math.exp(logit))

    def loss(dilution, *weights):
        regularisation = sum(
            softplus(toxicity._BIAS + weight) ** 2 for weight in weights
        )
        total = (dilution**2 + penalty * regularisation) / 2
        for row in rows:
            logits = dict.fromkeys(
                row["sentences"], toxicity._BIAS - dilution * row["log_length"]
            )
            for sentence_id, cue in zip(row["sentences"], row["cues"]):
                logits[sentence_id] += weights[cue]
            p_clean = (1 - leak) * math.prod(
                1 / (1 + math.exp(logit)) for logit in logits.values()
            )
            total -= row["weight"] * math.log(1 - p_clean if row["toxic"] else p_clean)
        return total

    weights, dilution, leak = toxicity._fit(pa.Table.from_pylist(rows), 4, penalty)
    params = [dilution, *weights]
    for index, value in enumerate(params):
        for perturbed in (max(value - 0.05, 0), value + 0.05):
            assert (
                loss(*params[:index], perturbed, *params[index + 1 :])
                >= loss(*params) - 1e-3
            )
