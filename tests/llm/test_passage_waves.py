"""Test that seeds with contexts larger than the corpus are batched without changing the results."""

from peakwatch.llm import passages
from peakwatch.llm.passages import PassageFinder


def test_batched_search_finds_passage_after_short_quotations(spark, monkeypatch):
    # Synthetic data: overlapping quotations below the minimum length, then two full copies.
    words = [f"w{i}" for i in range(70)]
    quotations = [
        words[i : i + 30] + [f"u{i}x{n}" for n in range(30)] for i in (0, 20, 40)
    ]
    texts = [" ".join(doc_words) for doc_words in (*quotations, words, words)]
    batch_sizes = []
    original_sources = PassageFinder._sources

    def record_batch_size(finder, positions_df, corpus):
        batch_sizes.append(positions_df.count())
        return original_sources(finder, positions_df, corpus)

    monkeypatch.setattr(PassageFinder, "_sources", record_batch_size)
    monkeypatch.setattr(passages, "_MIN_WAVE_BYTES", 4096)
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    passages_df = (
        PassageFinder()
        .find(docs_df)
        .select("doc_id", "source_doc_id", "n_words", "n_edits")
    )
    assert passages_df.collect() == [(4, 3, 70, 0)]
    assert max(batch_sizes) < sum(batch_sizes)
