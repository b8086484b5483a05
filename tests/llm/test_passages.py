"""Test repeated passage detection and chaining with synthetic data and brute-force references."""

import random
from itertools import product

import pytest

from peakwatch.llm import jobs
from peakwatch.llm.chaining import Match, find_collinear_chains
from peakwatch.llm.passages import PassageFinder, remove_passages
from tests.llm.corpus import (
    documents,
    replace_every_nth_word,
    generate_text,
    read,
    get_shingles,
    count_rows,
    words_of,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def make_unique_words(label, n_words):
    """Return unique filler words that cannot accidentally extend a quotation into a passage."""
    return " ".join(f"u{label}x{i}" for i in range(n_words))


def test_finds_all_exact_repeats_without_false_positives(spark, corpus_dir):
    rows = read(corpus_dir, "documents", "doc_id", "text")
    passages = jobs.repeated_passages(spark, corpus_dir).collect()
    seen, expected_ids = set(), set()
    for doc_id, text in sorted({row for row in rows if None not in row}):
        shingles = {shingle for shingle in get_shingles(text, 50) if len(shingle) == 50}
        if shingles & seen:
            expected_ids.add(doc_id)
        seen |= shingles
    assert expected_ids <= {passage.doc_id for passage in passages}

    def get_span_words(doc_id, start, end):
        return [
            words_of(text[start:end]) for key, text in rows if key == doc_id and text
        ]

    for passage in passages:
        assert passage.n_words >= 50 and passage.identity >= 0.8
        assert passage.n_words > 300 or any(
            len(target) == passage.n_words
            and edit_distance(target, source) <= passage.n_edits
            for target in get_span_words(*passage[:3])
            for source in get_span_words(*passage[3:6])
        )


def test_locates_and_removes_fuzzy_passages(spark):
    passage = generate_text(0, 200)
    min_length_passage = generate_text(9, 50)
    words = passage.split()
    repeats = {
        1: passage.upper(),
        2: replace_every_nth_word(passage, 15),
        3: " ".join(
            [*words[:60], "three", "new", "words", *words[60:120], *words[124:]]
        ),
        4: min_length_passage,
    }
    bodies = [
        f"{passage} and {min_length_passage}",
        *repeats.values(),
        " ".join(words[:49]),
    ]
    prefixes, suffixes = (
        [generate_text(base + n, 130) for n in range(6)] for base in (100, 200)
    )
    texts = [
        f"“{prefix}” {body} {suffix}"
        for prefix, body, suffix in zip(prefixes, bodies, suffixes)
    ]
    docs_df = documents(
        spark, [*texts, f"{generate_text(7, 80)} {generate_text(7, 80)}", None]
    )
    passages_df = PassageFinder().find(docs_df).cache()

    passages = {row.doc_id: row for row in passages_df.collect()}
    assert {
        key: texts[key][row.start : row.end] for key, row in passages.items()
    } == repeats
    assert {key: row.n_edits for key, row in passages.items()} == {
        1: 0,
        2: 13,
        3: 7,
        4: 0,
    }
    assert texts[0][passages[3].source_start : passages[3].source_end] == passage
    cleaned = dict(iter(count_rows(remove_passages(docs_df, passages_df))))
    assert cleaned == {
        key: text.replace(repeats[key], "") if key in repeats else text
        for key, text in count_rows(docs_df)
    }


def test_finds_full_span_of_heavily_edited_passages(spark):
    # The texts and their edits are synthetic.
    rng, texts, expected = random.Random(0), [], {}
    cases = product(
        (50, 60, 75, 100), (10, 15, 20), ("even", "random", "mixed"), range(5)
    )
    for case_id, (length, edit_percent, edit_mode, _) in enumerate(cases):
        target, n_edits = [
            f"w{case_id}x{i}" for i in range(length)
        ], length * edit_percent // 100
        positions = [(n + 1) * length // (n_edits + 1) for n in range(n_edits)]
        source = list(target)
        for i in (
            positions
            if edit_mode == "even"
            else rng.sample(range(4, length - 4), n_edits)
        ):
            replacements = (
                ["other", "", f"{target[i]} extra"]
                if edit_mode == "mixed"
                else ["other"]
            )
            source[i] = rng.choice(replacements)
        source = " ".join(source)
        passage = " ".join(target)
        filler = [generate_text(4 * case_id + part, 30) for part in range(4)]
        texts += [
            f"{filler[0]} {source} {filler[1]}",
            f"{filler[2]} {passage} {filler[3]}",
        ]
        expected[len(texts) - 1] = (passage, edit_distance(target, source.split()))
    passages = PassageFinder().find(documents(spark, texts)).collect()
    assert len(passages) == len(expected)
    for row in passages:
        assert (texts[row.doc_id][row.start : row.end], row.n_edits) == expected[
            row.doc_id
        ]


def has_passage(words, source, min_words):
    """Return whether any span with matching endpoints meets the length and identity thresholds."""
    for start, source_start in product(
        range(len(words) - min_words + 1), range(len(source))
    ):
        source_suffix = source[source_start:]
        row = list(range(len(source_suffix) + 1))
        for n_words, word in enumerate(
            words[start:] * (words[start] == source_suffix[0]), start=1
        ):
            prev_row, row = row, [n_words]
            for i, source_word in enumerate(source_suffix):
                row.append(
                    min(
                        prev_row[i] + (word != source_word),
                        prev_row[i + 1] + 1,
                        row[-1] + 1,
                    )
                )
                if (
                    word == source_word
                    and n_words >= min_words
                    and 5 * prev_row[i] <= n_words
                ):
                    return True
    return False


def test_randomly_edited_passages_match_edit_distance_search(spark):
    # The texts and their edits are synthetic. Words are shared only within each adjacent pair.
    rng, texts = random.Random(0), []
    for pair_id in range(300):
        vocabulary = [f"p{pair_id}w{n}" for n in range(rng.choice([12, 500]))]
        source = rng.choices(vocabulary, k=rng.randint(50, 62))
        edited = list(source)
        for i in rng.sample(range(len(edited)), rng.randint(7, 15)):
            new_word = rng.choice(vocabulary)
            edited[i] = rng.choice([new_word, new_word, "", f"{edited[i]} {new_word}"])
        texts += [" ".join(source), " ".join(edited)]
    words = [f"w{i}" for i in range(50)]
    texts += [" ".join(words), " ".join([words[0], "two", "edits", *words[3:]])]
    pairs = {
        n: (texts[n].split(), texts[n - 1].split()) for n in range(1, len(texts), 2)
    }
    expected = {
        doc_id for doc_id, pair in pairs.items() if has_passage(*pair, min_words=50)
    }
    assert 601 in expected and 100 < len(expected) < 250
    passages = PassageFinder().find(documents(spark, texts)).collect()
    assert {row.doc_id for row in passages} == expected
    for row in passages:
        target, source = (
            texts[key][start:end].split() for key, start, end in (row[:3], row[3:6])
        )
        assert (
            len(target) == row.n_words and edit_distance(target, source) <= row.n_edits
        )


def test_finds_repeats_when_common_footer_spans_tiles(spark):
    # These repeats have seeds only in the footer, so finding them requires searching its tiles.
    footer = " ".join(f"footer{i}" for i in range(14))
    bodies = [" ".join(f"d{doc_id}w{i}" for i in range(40)) for doc_id in range(900)]
    source_ids = {900 + n: 101 * n + 50 for n in range(8)}
    bodies += [
        replace_every_nth_word(bodies[source], 4, f"x{source}")
        for source in source_ids.values()
    ]
    docs_df = documents(spark, [f"{body} {footer}" for body in bodies])
    passages_df = PassageFinder(tile_size=400).find(docs_df)
    assert sorted(
        count_rows(passages_df, "doc_id", "source_doc_id").elements()
    ) == list(source_ids.items())


def test_source_can_be_shorter_than_min_passage_length(spark):
    words = generate_text(1, 40).split()
    texts = [
        " ".join(words),
        " ".join([*words[:20], generate_text(2, 10), *words[20:]]),
    ]
    passages_df = PassageFinder().find(documents(spark, texts))
    assert list(count_rows(passages_df, "doc_id", "n_words", "n_edits").elements()) == [
        (1, 50, 10)
    ]


def test_passage_in_all_documents_yields_one_row_per_repeat(spark):
    texts = [
        f"{generate_text(n, n % 17)} {generate_text(0, 51)} {generate_text(-n - 1000, 5)}"
        for n in range(1, 400)
    ]
    passages_df = PassageFinder().find(documents(spark, texts))
    assert sorted(count_rows(passages_df, "doc_id").elements()) == [
        (n,) for n in range(1, 399)
    ]


def test_repeated_word_run_prefers_full_length_source_over_earliest(spark):
    texts = [
        f"{generate_text(n, 60)} {'la ' * n}{generate_text(n + 1000, 60)}"
        for n in (20, 300, 290)
    ]
    passages_df = PassageFinder().find(documents(spark, texts))
    assert list(
        count_rows(passages_df, "doc_id", "source_doc_id", "n_words").elements()
    ) == [(2, 1, 290)]


def test_run_longer_than_source_is_fully_removed(spark):
    texts = []
    cases = [(10, 6, 100), (1, 50, 333), (3, 40, 90), (29, 3, 9)]
    for case_id, (length, *repeat_counts) in enumerate(cases):
        line = " ".join(f"w{case_id}x{i}" for i in range(length)) + "\n"
        for n in repeat_counts:
            texts.append(
                f"{generate_text(len(texts), 37)} {line * n}{generate_text(100 + len(texts), 20)}"
            )
    docs_df = documents(spark, texts)
    cleaned = dict(
        iter(count_rows(remove_passages(docs_df, PassageFinder().find(docs_df))))
    )
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        shingles = {i: tuple(words[i : i + 50]) for i in range(len(words) - 49)}
        repeated_positions = {
            i + n for i in shingles if shingles[i] in seen for n in range(50)
        }
        assert words_of(cleaned[doc_id]) == [
            w for i, w in enumerate(words) if i not in repeated_positions
        ]
        seen.update(shingles.values())


def test_repeated_line_run_matches_source_below_min_length(spark):
    line = make_unique_words("line", 9) + "\n"
    passages_df = PassageFinder().find(documents(spark, [line * 5, line * 6]))
    assert set(count_rows(passages_df, "doc_id", "source_doc_id")) == {(1, 0)}


def test_finds_longer_run_with_shared_prefix_or_suffix(spark):
    first_line, second_line = (
        make_unique_words(label, 9) + "\n" for label in ("first", "second")
    )
    prefix = make_unique_words("opening", 18)
    suffix = make_unique_words("close", 18)
    texts = [f"{prefix} {first_line * n}" for n in (3, 4)] + [
        f"{second_line * n}{suffix}" for n in (3, 4)
    ]
    passages_df = PassageFinder().find(documents(spark, texts))
    assert set(count_rows(passages_df, "doc_id", "source_doc_id")) == {(1, 0), (3, 2)}


def test_repeated_word_passages_are_independent_of_tile_size(spark):
    # Synthetic data: each run is below the minimum passage length without its context.
    rng = random.Random(0)
    text_parts = [
        (make_unique_words(f"a{n}", 16), "la " * rng.randint(22, 30)) for n in range(90)
    ]
    source_ids = {90 + n: 11 * n + 5 for n in range(8)}
    text_parts += [
        (replace_every_nth_word(text_parts[n][0], 3, f"x{n}"), text_parts[n][1])
        for n in source_ids.values()
    ]
    texts = [
        f"{context} {run}" if len(run) % 2 else f"{run}{context}"
        for context, run in text_parts
    ]
    docs_df = documents(spark, texts)
    untiled_df, tiled_df = (
        PassageFinder(38, tile_size=size).find(docs_df) for size in (12_000, 150)
    )
    assert set(count_rows(untiled_df, "doc_id", "source_doc_id")) & set(
        source_ids.items()
    )
    assert count_rows(tiled_df) == count_rows(untiled_df)


def test_finds_passage_between_matches_from_another_source(spark):
    prefix, middle, suffix = (generate_text(seed, 70) for seed in range(3))
    texts = [
        f"{prefix} {generate_text(3, 70)} {suffix}",
        middle,
        f"{prefix} {middle} {suffix}",
    ]
    passages = (
        PassageFinder()
        .find(documents(spark, texts))
        .filter("source_doc_id = 1")
        .collect()
    )
    assert [texts[row.doc_id][row.start : row.end] for row in passages] == [middle]


def test_finds_exact_repeat_after_partial_quotations(spark):
    texts, expected = [], {}
    for case_id in range(1, 41):
        words = generate_text(case_id, 50 + case_id % 5).replace(".", "").split()
        passage = " ".join(words)
        prefix = " ".join(words[:49])
        suffix = " ".join(words[-49:])
        filler = [make_unique_words(1000 * case_id + part, 120) for part in range(5)]
        quotations = f"{suffix} {filler[0]} {prefix} {filler[1]}"
        source = f"{filler[2]} {passage}"
        texts += [quotations, source] if case_id % 2 else [f"{quotations} {source}"]
        expected[len(texts)] = (len(texts) - 1, passage)
        texts.append(f"{filler[3]} {passage} {filler[4]}" if case_id % 3 else passage)
    passages = PassageFinder().find(documents(spark, texts)).collect()
    assert len(passages) == len(expected)
    for doc_id, start, end, source_doc_id, *_ in passages:
        assert (source_doc_id, texts[doc_id][start:end]) == expected[doc_id]


def test_finds_edited_repeat_after_partial_quotations(spark):
    # The texts and their edits are synthetic.
    texts, expected = [], []
    for case_id in range(1, 31):
        words = generate_text(case_id, 73).replace(".", "").split()
        passage = " ".join(words)
        edited = replace_every_nth_word(passage, (37, 8, 5)[case_id % 3])
        quotations = [" ".join(words[:45]), " ".join(words[-45:])] * (1 + case_id % 4)
        for body in (*quotations, passage, edited):
            texts.append(
                f"{make_unique_words(len(texts), 60)} {body} {make_unique_words(1000 + len(texts), 60)}"
            )
        expected.append((len(texts) - 1, len(texts) - 2, edited))
    passages = PassageFinder().find(documents(spark, texts)).collect()
    actual = [
        (row.doc_id, row.source_doc_id, texts[row[0]][row.start : row.end])
        for row in passages
    ]
    assert sorted(actual) == expected


def test_covers_all_exact_repeats_in_boilerplate_text(spark):
    rng = random.Random(0)
    lines = [generate_text(seed, rng.randint(14, 30)) for seed in range(12)]
    texts = ["\n".join(rng.sample(lines, 8)) for _ in range(150)]
    covered_by_doc = [set() for _ in texts]
    for doc_id, start, end, *_ in (
        PassageFinder().find(documents(spark, texts)).collect()
    ):
        covered_by_doc[doc_id].update(
            range(*(len(words_of(texts[doc_id][:offset])) for offset in (start, end)))
        )
    seen, uncovered = set(), []
    for words, covered in zip(map(words_of, texts), covered_by_doc):
        shingles = {i: tuple(words[i : i + 50]) for i in range(len(words) - 49)}
        uncovered += [
            set(range(i, i + 50)) - covered for i in shingles if shingles[i] in seen
        ]
        seen.update(shingles.values())
    assert uncovered and not any(uncovered)


@pytest.mark.parametrize("seed", range(5))
def test_best_chain_score_matches_quadratic_search(seed):
    rng = random.Random(seed)
    anchors = [
        (rng.randrange(300), rng.randrange(300), rng.randint(1, 15)) for _ in range(120)
    ]
    matches = sorted({Match(a, a + length, b, b + length) for a, b, length in anchors})

    def gap_penalty(previous, current):
        gaps = current.start - previous.end, current.source_start - previous.source_end
        return 0.25 * sum(gaps) if min(gaps) >= 0 else float("inf")

    best_scores = {}
    for match in matches:
        gains = [
            score - gap_penalty(previous, match)
            for previous, score in best_scores.items()
        ]
        best_scores[match] = match.end - match.start + max([0, *gains])
    chains = find_collinear_chains(matches, 0.25)
    score = sum(m.end - m.start for m in chains[0]) - sum(
        map(gap_penalty, chains[0], chains[0][1:])
    )
    assert score == max(best_scores.values())
    assert sorted(match for chain in chains for match in chain) == matches
