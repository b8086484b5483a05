"""Test the source divergence audit against Python and SQL reference implementations."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from peakwatch.llm import jobs, jobs_sql, term_counts
from peakwatch.llm.divergence import DivergenceAudit
from tests.llm import corpus
from tests.llm.corpus import labelled, generate_text, read, count_rows


def reference_audit(rows, min_documents=10, top_terms=10):
    counts_by_lang = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts_by_lang[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    report = Counter()
    for lang, counts_by_source in counts_by_lang.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        overall_shares = smoothed_term_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares_by_source = {
            source: smoothed_term_shares(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, shares in shares_by_source.items():
            pairs = [
                (-sum(map(difference, shares, other_shares)), other_source.encode())
                for other_source, other_shares in shares_by_source.items()
                if other_source != source
            ]
            terms = [
                (-difference(p, q), term)
                for term, p, q in zip(vocabulary, shares, overall_shares)
                if counts_by_source[source][term] and p > q
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                for rank, (neg_score, item) in enumerate(items, start=1):
                    report[lang, source, part, item.decode(), -neg_score, rank] += 1
    return report


def smoothed_term_shares(counts, vocabulary):
    total = sum(counts[term] + 2 for term in vocabulary)
    return [1 + 10**9 * (counts[term] + 2) // total for term in vocabulary]


def difference(p, q):
    return (p - q) ** 2 // (p + q)


def make_edge_case_rows():
    rng = random.Random(0)
    words = [*generate_text(0, 60).split(), "É", "é", "ｚ", "🙂", "A1b", "a"]
    label_choices = ("en", "", None, "EN"), (
        None,
        "",
        "web",
        "Web",
        "books",
        "ｚ",
        "🙂",
    )
    rows = [
        (
            *map(rng.choice, label_choices),
            " ".join(rng.choices(words, k=rng.randrange(40))),
        )
        for _ in range(300)
    ]
    tied_terms_text = " ".join(generate_text(1, 30).split())
    return [
        *rows,
        *[("tied", "copies", tied_terms_text)] * 12,
        *[("tied", "plain", "same same")] * 10,
        ("en", "silent", None),
        ("en", "digits", "12 34"),
        ("en", "long", f"{generate_text(2, 60_000)} {'a ' * 50_000}"),
        ("rare", "one", "too few"),
        ("rare", "two", ""),
        ("alone", "one", "too few"),
    ]


def test_source_divergence_matches_python_and_sql_references(spark, labelled_dir):
    result = count_rows(jobs.source_divergence(spark, labelled_dir))
    assert result == reference_audit(
        read(labelled_dir, "documents", "lang", "source", "text")
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{labelled_dir}/documents.parquet").create_view(
            "documents"
        )
        assert result == Counter(connection.sql(jobs_sql.SOURCE_DIVERGENCE).fetchall())


@pytest.mark.parametrize("digest_bits", [2, 7])
def test_report_is_unaffected_by_hash_collisions_small_tiles_and_shuffle_joins(
    spark, configure, monkeypatch, digest_bits
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1 if digest_bits == 7 else "10m"}
    )
    monkeypatch.setattr(term_counts, "_TALLY_CELLS", 1)
    audit = DivergenceAudit(3, digest_bits=digest_bits, tile_sources=3, tile_terms=16)
    report_df = audit.profile(
        labelled(spark, make_edge_case_rows()).repartition(5)
    ).report(top_terms=4)
    assert count_rows(report_df) == reference_audit(
        make_edge_case_rows(), min_documents=3, top_terms=4
    )


def test_spam_source_is_most_divergent_and_its_overused_terms_are_reported(spark):
    rng = random.Random(1)
    words = corpus.words_of(generate_text(3, 200))
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(160)]
    rows = [("en", f"site{n % 4}", text) for n, text in enumerate(texts[20:])]
    rows += [("en", "spam", f"{text} {'Cheap pills! ' * 15}") for text in texts[:20]]
    profiles = DivergenceAudit().profile(labelled(spark, rows))
    most_divergent_df = profiles.distances().filter("rank = 1 AND source != 'spam'")
    assert count_rows(most_divergent_df, "item") == {("spam",): 4}
    overused_df = profiles.overused_terms(2).filter("source = 'spam'")
    assert set(count_rows(overused_df, "rank", "item")) == {(1, "cheap"), (2, "pills")}
    assert "string" not in dict(profiles.shares.dtypes).values()


def test_shares_are_exact_for_very_large_counts(spark):
    count = 3 * 10**15 - 3
    total = 9 * 10**15 - 14
    n_terms = 7
    df = spark.createDataFrame(
        [(count, total, n_terms)], "n long, total long, n_terms long"
    )
    assert (
        df.select(DivergenceAudit()._share(F.col("n"), "total")).first()[0]
        == 333_333_334
    )
