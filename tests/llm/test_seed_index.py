"""Test the seed index against a dictionary of first occurrences, and check candidate pruning."""

import random

import numpy as np
import pytest

from peakwatch.llm.chaining import PassageRule
from peakwatch.llm.seed_index import find_shared_runs

RULE = PassageRule(min_words=50, min_identity=0.8)


def test_repeated_seeds_map_to_first_occurrence(spark):
    # Synthetic data: a small vocabulary, a repeated-word run, and two texts longer than one chunk.
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = [
        rng.choices(vocabulary, k=length) for length in [70_000, 140_000, *[90] * 200]
    ]
    texts += [["la"] * 70_000, texts[1][65_000:66_000], texts[5]]
    rows = [
        (rng.randrange(-50, 50), crc32, " ".join(words))
        for crc32, words in enumerate(texts)
    ]
    first_locations, expected = {}, {}
    for doc_id, crc32, _ in sorted(rows):
        for i in range(len(texts[crc32]) - 3):
            location = (doc_id, crc32, i)
            if (
                first_location := first_locations.setdefault(
                    tuple(texts[crc32][i : i + 4]), location
                )
            ) != location:
                expected[location] = first_location

    docs_df = spark.createDataFrame(rows, "doc long, text_crc32 long, text string")
    actual, seed_ids = {}, {}
    for row in (
        find_shared_runs(docs_df, RULE, text_bytes=0)
        .drop("numbered")
        .toArrow()
        .to_pylist()
    ):
        seeds = {}
        for run in row["plain"]:
            assert run["previous"] == seeds.get(run["at"] - 1, -1)
            for offset in range(run["n_seeds"]):
                first_location = (
                    run["source"],
                    run["source_crc32"],
                    run["source_at"] + offset,
                )
                actual[row["doc"], row["text_crc32"], run["at"] + offset] = (
                    first_location
                )
                seeds[run["at"] + offset] = run["seed"] + offset
                assert (
                    seed_ids.setdefault(first_location, run["seed"] + offset)
                    == run["seed"] + offset
                )
    assert actual == expected
    assert len(set(seed_ids.values())) == len(seed_ids)


def is_in_passage(rule, is_repeated, seed_pos):
    """Return whether any window around the seed could satisfy the passage rule.

    Assumes the minimum number of edits needed to account for the non-repeated seeds.
    """

    def count_cumulative_edits(flags):
        counts, covered_until = [0], 0
        for i, flag in enumerate(flags):
            is_edited = not flag and i >= covered_until
            covered_until = i + rule.seed_words if is_edited else covered_until
            counts.append(counts[-1] + is_edited)
        return np.array(counts)

    left_edits = count_cumulative_edits(
        is_repeated[seed_pos - rule.reach : seed_pos][::-1]
    )
    right_edits = count_cumulative_edits(
        is_repeated[seed_pos + 1 : seed_pos + 1 + rule.reach]
    )
    n_words = (
        np.add.outer(np.arange(len(left_edits)), np.arange(len(right_edits)))
        + rule.seed_words
    )
    is_similar = np.add.outer(left_edits, right_edits) <= rule.max_edits(n_words)
    return (is_similar & (n_words >= rule.min_words) & (n_words <= rule.reach)).any()


@pytest.mark.parametrize("rule", [RULE, PassageRule(30, 0.85), PassageRule(64, 0.7)])
def test_candidate_pruning_has_no_false_negatives(rule):
    probabilities = np.repeat([0, 0.02, 0.1, 0.2, 0.3, 0.5, 0], 300)
    is_repeated = np.random.default_rng(0).random(len(probabilities)) < probabilities
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    is_required = np.array(
        [is_in_passage(rule, is_repeated, start) for start in starts]
    )
    is_candidate = rule.may_hold(starts, ends)
    assert (
        is_candidate[is_required].all() and is_required.any() and not is_candidate.all()
    )
