"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from peakwatch.llm import jobs
from peakwatch.llm.components import connected_components
from peakwatch.llm.jaccard import JaccardJoin, choose_banding
from tests.llm.corpus import documents, generate_text, read, get_shingles, count_rows


def brute_force_pairs(rows):
    shingles = [get_shingles(text) for _, text in rows]

    def is_near_duplicate(a, b):
        union_size = len(shingles[a] | shingles[b])
        is_identical = (rows[a][1] or "") == (rows[b][1] or "")
        return is_identical or (
            union_size > 0 and len(shingles[a] & shingles[b]) / union_size >= 0.8
        )

    indices = range(len(rows))
    adjacency = [{b for b in indices if is_near_duplicate(a, b)} for a in indices]
    expected = Counter()
    for (doc_id, _), neighbours in zip(rows, adjacency):
        component = neighbours
        while (
            expanded := set().union(*(adjacency[node] for node in component))
        ) != component:
            component = expanded
        class_id = min({rows[node][0] for node in component} - {None}, default=None)
        expected[doc_id, class_id, len(component), len(neighbours) - 1] += 1
    return expected


def test_near_duplicates_match_brute_force(spark, corpus_dir):
    expected = brute_force_pairs(read(corpus_dir, "documents", "doc_id", "text"))
    assert count_rows(jobs.near_duplicates(spark, corpus_dir)) == expected


def test_large_cluster_split_across_tiles_keeps_all_edges(spark):
    rng = random.Random(0)
    words = generate_text(0, 120).split()
    cluster_texts = [
        " ".join(f"v{copy_id}" if rng.random() < 0.012 else word for word in words)
        for copy_id in range(150)
    ]
    threshold_texts = ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g"]
    texts = [*cluster_texts, *threshold_texts]
    classes_df = JaccardJoin(block_texts=16).classes(documents(spark, texts))
    assert count_rows(classes_df) == brute_force_pairs(list(enumerate(texts)))


def test_deduplicating_large_cluster_matches_brute_force_with_fewer_comparisons(spark):
    # Synthetic texts: near-duplicates, distant variants, and pairs whose second text matches the
    # cluster only transitively, through the first.
    rng = random.Random(0)
    words = generate_text(0, 120).split()

    def make_variant(copy_id, positions):
        return " ".join(
            f"v{copy_id}" if i in positions else word for i, word in enumerate(words)
        )

    texts = [make_variant(copy_id, rng.sample(range(120), 1)) for copy_id in range(400)]
    texts += [
        make_variant(copy_id, rng.sample(range(120), 4)) for copy_id in range(400, 408)
    ]
    texts += [
        make_variant(copy_id, [0, 30, 60, 90][:n])
        for copy_id in range(408, 412)
        for n in (2, 4)
    ]
    rng.shuffle(texts)
    tile_row_count = spark.sparkContext.accumulator(0)

    class InstrumentedJaccardJoin(JaccardJoin):
        def _link_tile(self, tile):
            tile_row_count.add(len(tile))
            return super()._link_tile(tile)

    retained_ids = count_rows(
        InstrumentedJaccardJoin(block_texts=16).deduplicate(documents(spark, texts)),
        "doc_id",
    )
    representative_ids = {
        (class_id,) for _, class_id, *_ in brute_force_pairs(list(enumerate(texts)))
    }
    assert retained_ids == Counter(representative_ids) and len(representative_ids) > 1
    # An all-pairs comparison would replicate each text to 27 tiles, one per block of the cluster.
    assert 2 * 400 <= tile_row_count.value < 6 * len(texts)


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (1, 1)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows = choose_banding(threshold, recall, 128)
    assert bands * rows <= 128
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold**rows) ** (bands - 1)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 16)


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(0).sample(range(100), 100)
    edges_df = spark.createDataFrame([*pairwise(path), (500, 500)], "a long, b long")
    assert set(count_rows(connected_components(edges_df))) == {
        (node, 0) for node in path
    } | {(500, 500)}
