"""Test batched seed extension against a full edit-distance matrix."""

import random

import numpy as np
import pytest

from peakwatch.llm.chaining import PassageRule
from tests.llm.test_passages import edit_distance


def generate_corrupted_pair(rng, rule):
    """Return two corrupted copies of a text that share a seed, each as (words, seed offset)."""
    vocabulary = range(1, rng.choice([2, 4, 30, 500]) + 1)
    flanks = [
        rng.choices(vocabulary, k=rng.randint(0, rule.min_words)) for _ in range(2)
    ]
    seed = rng.choices(vocabulary, k=rule.seed_words)
    error_rate = rng.choice([0.05, 0.15, 0.3])

    def corrupt(words):
        corrupted = []
        for word in words:
            mutations = [[], [rng.choice(vocabulary)], [word, word]]
            corrupted += rng.choice(mutations) if rng.random() < error_rate else [word]
        return corrupted

    copies = [list(map(corrupt, flanks)) for _ in range(2)]
    return [([*left, *seed, *right], len(left)) for left, right in copies]


def find_extensions_ending_on_match(words, source_flank, source_inward):
    """Return (word count, edit count) for every extension that ends on a matching source word.

    The match may lie in ``source_flank`` or in ``source_inward``, which runs back through the seed.
    """
    extensions = {(0, 0)}
    row = list(range(len(source_flank) + 1))
    for n_words, word in enumerate(words, start=1):
        prev_row, row = row, [n_words]
        for i, source_word in enumerate(source_flank):
            row.append(
                min(
                    prev_row[i] + (word != source_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
        edits = [
            prev_row[i]
            for i, source_word in enumerate(source_flank)
            if word == source_word
        ]
        edits += [
            n_words + depth
            for depth, source_word in enumerate(source_inward)
            if word == source_word
        ]
        extensions.update([(n_words, min(edits))] if edits else [])
    return extensions


def is_in_passage(rule, query_copy, source_copy):
    (words, start), (source, source_start), seed_len = (
        query_copy,
        source_copy,
        rule.seed_words,
    )
    left = find_extensions_ending_on_match(
        words[:start][::-1], source[:source_start][::-1], source[source_start:]
    )
    right = find_extensions_ending_on_match(
        words[start + seed_len :],
        source[source_start + seed_len :],
        source[: source_start + seed_len][::-1],
    )
    n_words, edits = (np.array([*left])[:, None] + [*right]).reshape(-1, 2).T + [
        [seed_len],
        [0],
    ]
    return bool(
        ((n_words >= rule.min_words) & (edits <= rule.max_edits(n_words))).any()
    )


def get_flanks(rule, words, seed_start):
    padded = np.pad(np.array(words, np.uint32), rule.reach)
    return padded[
        rule.reach + rule.flank_places(seed_start, seed_start + rule.seed_words)
    ]


@pytest.mark.parametrize("min_words, min_identity", [(50, 0.8), (20, 0.9), (64, 0.7)])
def test_seed_is_extended_if_and_only_if_passage_exists(min_words, min_identity):
    rule = PassageRule(min_words, min_identity)
    rng = random.Random(0)
    pairs = [generate_corrupted_pair(rng, rule) for _ in range(400)]
    query_flanks, source_flanks = (
        np.array([get_flanks(rule, *pair[side]) for pair in pairs]) for side in range(2)
    )
    expected = [is_in_passage(rule, *pair) for pair in pairs]
    assert 30 < sum(expected) < 370
    assert rule.holds(query_flanks, source_flanks).tolist() == expected

    extensions = rule.extend(
        query_flanks, source_flanks, np.full(400, rule.seed_words), np.zeros(400, int)
    )
    assert (extensions[:, -1] >= 0).tolist() == expected
    for index in np.flatnonzero(expected):
        (words, start), (source, source_start) = pairs[index]
        left, source_left, right, source_right, edits = extensions[index]
        passage = words[start - left : start + rule.seed_words + right]
        source_passage = source[
            source_start - source_left : source_start + rule.seed_words + source_right
        ]
        assert len(passage) >= min_words
        assert (
            edit_distance(passage, source_passage)
            <= edits
            <= rule.max_edits(len(passage))
        )
