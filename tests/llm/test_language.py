"""Test language identification: held-out accuracy, scoring and error-correcting output codes."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from peakwatch.llm import jobs, language
from peakwatch.llm.language import LanguageModel, train_language_model
from peakwatch.llm.output_codes import decode, design_codewords, least_distance
from tests.llm.corpus import documents, labelled, read, count_rows

# Synthetic languages. The first nine share an alphabet and differ only in their syllables.
ALPHABETS = [
    *["aeioubdgklmnprst"] * 9,
    "абвгдежзиклмно",
    "αβγδεζηθικλμ",
    "山川日月火水木金土人",
]


def generate_language_text(lang_index, seed, n_words=40):
    rng = random.Random(lang_index)
    syllables = ["".join(rng.choices(ALPHABETS[lang_index], k=3)) for _ in range(25)]
    rng.seed(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


TRAINING_ROWS = [
    (f"l{n:02}", None, generate_language_text(n, seed))
    for n in range(12)
    for seed in range(8 + 4 * n)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        labelled(spark, TRAINING_ROWS), max_docs_per_language=30
    )


def predict_languages(spark, model, texts):
    predictions_df = (
        documents(spark, texts)
        .select("doc_id", model.identify("text"))
        .orderBy("doc_id")
    )
    return [pred for _, pred in predictions_df.collect()]


def test_held_out_accuracy_on_sample_exceeds_95_percent(spark, samples):
    data_dir = str(samples / "sf0.01")
    true_labels = dict(read(data_dir, "documents", "doc_id", "lang"))
    rows = jobs.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.lang_pred != "und"]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in eval_rows]) > 0.95
    )


def test_predicts_known_language_unless_text_has_no_letters(spark, labelled_dir):
    rows = read(labelled_dir, "documents", "doc_id", "lang", "text")
    result = jobs.document_languages(spark, labelled_dir).collect()
    expected = Counter(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, _, text in rows
    )
    assert Counter((row.doc_id, row.lang_pred != "und") for row in result) == expected
    assert {row.lang_pred for row in result} <= {
        "und",
        *(lang for _, lang, _ in rows),
    } - {None}
    assert all(0 <= row.score <= 1 for row in result)


def test_identifies_all_languages_in_short_and_long_texts(spark, model):
    cases = list(itertools.product(range(12), range(100, 110), (4, 3000)))
    predictions = predict_languages(
        spark, model, [generate_language_text(*case) for case in cases]
    )
    assert [pred.lang for pred in predictions] == [
        f"l{lang_index:02}" for lang_index, *_ in cases
    ]


def test_mixed_language_text_is_ambiguous_and_text_without_letters_is_undetermined(
    spark, model
):
    texts = [
        f"{generate_language_text(7, 1, n)} {generate_language_text(8, 1, 200 - n)}"
        for n in range(0, 201, 10)
    ]
    predictions = predict_languages(spark, model, texts)
    assert (predictions[0].lang, predictions[-1].lang) == ("l08", "l07")
    assert not (predictions[0].ambiguous or predictions[-1].ambiguous)
    ambiguous_pairs = {
        frozenset((pred.lang, pred.runner_up)) for pred in predictions if pred.ambiguous
    }
    assert ambiguous_pairs == {frozenset(("l07", "l08"))}
    for pred in predict_languages(spark, model, [None, "", " 12.5% ", "🙂 — €"]):
        assert tuple(pred) == ("und", 0, None, False)


def test_scores_match_reference_implementation(spark, model):
    def hash_ngram(ngram, size):
        return (int.from_bytes(ngram) + size) * (
            0x9E3779B1 + size * 0x02000326
        ) % 2**32 >> 14

    def predict_proba(text):
        words = re.findall(r"[^\W\d_]+", text.lower())
        encoded = b"\0\0\0" + "".join(f"{word}\0" for word in words).encode()
        ends = range(4, len(encoded) + 1)
        bucket_counts = Counter(
            hash_ngram(encoded[end - n : end], n) for end in ends for n in (1, 2, 3, 4)
        )
        features = np.sqrt(
            np.array(list(bucket_counts.values())) / bucket_counts.total()
        )
        margins = model.weights.value[:, list(bucket_counts)] @ features
        mean_hamming = np.mean(
            [a != b for a, b in itertools.combinations(model.codewords, 2)]
        )
        likelihoods = [
            math.exp(
                -np.average(np.log1p(np.exp(-bits * margins)), weights=accuracy)
                / mean_hamming
            )
            for bits, accuracy in zip(model.codewords, model.accuracy)
        ]
        return np.array(likelihoods) / sum(likelihoods)

    texts = [
        "a",
        "Ba, 12 ko!",
        generate_language_text(3, 0, 1),
        f"{generate_language_text(9, 0, 2).upper()} {generate_language_text(2, 0, 2)}",
    ]
    for text, pred in zip(texts, predict_languages(spark, model, texts)):
        assert pred.lang == model.languages[predict_proba(text).argmax()]
        assert pred.score == pytest.approx(predict_proba(text).max(), rel=1e-4)


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = ["", "first words", None, "x", "?", "last words"]
    batch_ngrams = language._extract_ngrams(pa.array(texts))
    for text, text_slice in zip(
        texts, map(slice, batch_ngrams.bounds, batch_ngrams.bounds[1:])
    ):
        text_ngrams = language._extract_ngrams(pa.array([text], pa.string()))
        assert text_ngrams.buckets.tolist() == batch_ngrams.buckets[text_slice].tolist()


def test_model_ignores_row_order_and_round_trips_through_save_and_load(
    spark, model, tmp_path
):
    shuffled_df = labelled(
        spark, [(None, "web", "no label"), *TRAINING_ROWS[::-1]]
    ).repartition(7)
    train_language_model(shuffled_df, max_docs_per_language=30).save(
        spark, str(tmp_path)
    )
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    np.testing.assert_allclose(
        loaded_model.weights.value, model.weights.value, atol=1e-6
    )
    texts = [generate_language_text(lang_index, 0, 1) for lang_index in range(12)]
    assert predict_languages(spark, loaded_model, texts) == predict_languages(
        spark, model, texts
    )


@pytest.mark.parametrize(
    ("languages", "answer"), [([], ("und", 0)), (["solo"], ("solo", 1))]
)
def test_handles_fewer_than_two_languages(spark, languages, answer):
    trivial_model = train_language_model(
        labelled(spark, [(lang, None, "words") for lang in languages])
    )
    predictions_df = (
        documents(spark, ["any text"])
        .select(trivial_model.identify("text").alias("of"))
        .select("of.*")
    )
    assert list(count_rows(predictions_df)) == [(*answer, None, False)]


def test_rejects_more_labels_than_max_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(labelled(spark, TRAINING_ROWS), max_languages=11)


@pytest.mark.parametrize(
    ("n_classes", "distance"), [(2, 1), (4, 4), (7, 32), (8, 28), (200, 16)]
)
def test_decoding_corrects_bit_errors(n_classes, distance):
    codewords = design_codewords(n_classes)
    assert least_distance(codewords) >= distance
    error_mask = np.tile(
        np.arange(codewords.shape[1]) < (distance - 1) // 2, (n_classes, 1)
    )
    margins = (
        np.where(np.random.default_rng(0).permuted(error_mask, axis=1), -3, 3)
        * codewords
    )
    decoded = decode(margins, codewords, np.ones(codewords.shape)).argmax(axis=1)
    assert decoded.tolist() == list(range(n_classes))


def test_decoding_downweights_low_accuracy_bits():
    codewords = design_codewords(3)
    accuracy = np.ones((3, 3))
    margins = codewords[:1] * np.array([-3.0, 1.0, 2.0])
    assert decode(margins, codewords, accuracy).argmax() == 1
    accuracy[0, 0] = 0.1
    assert decode(margins, codewords, accuracy).argmax() == 0
