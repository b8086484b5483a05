"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from peakwatch.llm import fingerprints, jobs
from peakwatch.llm.fingerprints import containment, estimate_jaccard, sketch
from tests.llm.corpus import (
    documents,
    replace_every_nth_word,
    generate_text,
    get_shingles,
    count_rows,
)


def compare_sketches(spark, left_text, right_text, fraction):
    pair_df = spark.createDataFrame(
        [(left_text, right_text)], "one string, other string"
    )
    sketches = [sketch(name, fraction) for name in pair_df.columns]
    return pair_df.select(estimate_jaccard(*sketches), containment(*sketches)).first()


def test_fraction_of_one_keeps_every_distinct_shingle(spark, corpus_dir):
    docs_df = jobs.read_table(spark, corpus_dir, "documents")
    for text, hashes in docs_df.select("text", sketch("text", 1)).collect():
        assert hashes == sorted(set(hashes)) and len(hashes) == len(get_shingles(text))


def test_estimates_containment_and_jaccard_for_embedded_text(spark):
    chapter = generate_text(1, 3000)
    book = f"{generate_text(2, 100_000)} {replace_every_nth_word(chapter, 20)}"
    chapter_shingles = get_shingles(chapter)
    book_shingles = get_shingles(book)
    jaccard_estimate, containment_estimate = compare_sketches(
        spark, chapter, book, 1 / 8
    )
    assert containment_estimate == pytest.approx(
        len(chapter_shingles & book_shingles) / len(chapter_shingles), abs=0.06
    )
    assert jaccard_estimate == pytest.approx(
        len(chapter_shingles & book_shingles) / len(chapter_shingles | book_shingles),
        abs=0.005,
    )


def test_empty_sketches_yield_null_or_zero_similarity(spark):
    assert tuple(compare_sketches(spark, None, "", 1)) == (None, None)
    assert tuple(compare_sketches(spark, "word", "", 1)) == (0.0, 0.0)


def test_texts_with_empty_sketches_match_only_duplicates(spark):
    pairs = [
        (None, ""),
        ("red fox", "red fox"),
        ("red fox", "blue whale"),
        ("?", generate_text(0, 200)),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity = estimate_jaccard(*map(fingerprints.fingerprint, pairs_df.columns))
    assert pairs_df.select(sketch("one"), similarity).collect() == [
        ([], 1),
        ([], 1),
        ([], 0),
        ([], 0),
    ]


def test_downsampling_matches_coarser_sketch(spark):
    coarse = sketch("text", 1 / 16)
    downsampled = fingerprints.downsample(sketch("text", 1 / 2), 1 / 16)
    docs_df = documents(spark, [generate_text(1, 500)])
    expected, actual, sketch_hex = docs_df.select(
        coarse, downsampled, fingerprints.sketch_to_hex(coarse)
    ).first()
    assert expected == actual != [] and sketch_hex == "".join(
        f"{value:016x}" for value in expected
    )


def test_merged_sketch_contains_each_input_sketch(spark):
    texts = [
        generate_text(1, 104),
        generate_text(2, 104),
        f"{generate_text(1, 104)} {generate_text(3, 100)}",
        generate_text(4, 104),
        None,
    ]
    sketches_df = documents(spark, texts).withColumn("sketch", sketch("text", 1))
    merged = fingerprints.merge_sketches(sketches_df.filter(F.col("doc_id") < 2))
    containment_by_doc = dict(
        iter(count_rows(fingerprints.containment_in_corpus(sketches_df, merged)))
    )
    assert containment_by_doc == {0: 1.0, 1: 1.0, 2: 0.5, 3: 0.0, 4: None}
