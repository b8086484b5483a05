"""Test suffix-array matching against a brute-force sliding-window scan."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from peakwatch.llm import jobs
from peakwatch.llm.decontamination import Decontaminator, summarize_leaked_items
from peakwatch.llm.suffix_array import SuffixArray
from tests.llm.corpus import documents, generate_text, read, count_rows


def ascii_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination_scan(rows, items, window=13):
    """Yield each document's id, word count, matched word count and matching benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = ascii_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = ascii_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def make_benchmark_df(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_benchmark_overlap_matches_reference_scan(spark, corpus_dir):
    rows = read(corpus_dir, "documents", "doc_id", "text")
    expected = Counter()
    for doc_id, n_words, n_hit, ids in reference_contamination_scan(
        rows, read(corpus_dir, "benchmark", "item_id", "text")
    ):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        expected[
            doc_id,
            n_words,
            n_hit,
            len(ids),
            digest,
            0 < n_hit and 20 * n_hit >= n_words,
        ] += 1
    assert (
        count_rows(jobs.benchmark_overlap(spark, corpus_dir).drop("longest_match"))
        == expected
    )


def test_repetitive_text_matches_reference_with_small_shards_and_blocks(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    items = [" ".join(rng.choices("ab", k=rng.randrange(4, 12))) for _ in range(12)]
    decontaminator = Decontaminator(window=7, shard_bytes=300, block_bytes=100)
    report = decontaminator.report(
        documents(spark, texts), make_benchmark_df(spark, items)
    ).collect()
    assert sorted(row[:4] for row in report) == list(
        reference_contamination_scan(enumerate(texts), enumerate(items), 7)
    )
    for row in report:
        for start, length, item_id, item_start in row.matches:
            item_span = items[int(item_id)].split()[item_start:][:length]
            assert texts[row.doc_id].split()[start:][:length] == item_span


@pytest.mark.parametrize("n_symbols", [1, 2, 1000])
def test_suffixes_are_sorted(n_symbols):
    symbols = [
        *np.random.default_rng(0).integers(n_symbols, size=700).tolist(),
        n_symbols,
    ]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


def test_removes_documents_at_five_percent_overlap_and_reports_longest_match(spark):
    item_words = generate_text(0, 40).split()
    short_span = " ".join(item_words[:13])
    long_span = " ".join(item_words[5:35])
    texts = [
        f"{generate_text(1, 247)} {short_span}",
        f"{generate_text(2, 248)} {short_span}",
        f"one two {long_span}",
        " ".join(item_words[:12]),
        " ".join(item_words[12:24]),
    ]
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, [" ".join(item_words)])
    assert set(
        count_rows(Decontaminator().remove(docs_df, benchmark_df), "doc_id")
    ) == {(1,), (3,), (4,)}
    leaks_df = summarize_leaked_items(Decontaminator().report(docs_df, benchmark_df))
    assert list(count_rows(leaks_df)) == [("0", 3, 30, 2, 2, 5)]
    assert Decontaminator().remove(docs_df, benchmark_df.limit(0)).count() == 5


def test_single_repeated_word_yields_one_match_per_item(spark):
    items = [f"item{item_id} {'0 ' * (20 + item_id)}" for item_id in range(100)]
    docs_df = documents(spark, ["start " + "0 " * 20_000])
    row = Decontaminator().report(docs_df, make_benchmark_df(spark, items)).first()
    assert (row.n_words, row.n_hit) == (20_001, 20_000)
    assert sorted(map(tuple, row.matches)) == [
        (1, 20 + n, str(n), 1) for n in range(100)
    ]
