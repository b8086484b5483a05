"""Test the Merkle manifest against a pure-Python reference implementation."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peakwatch.llm import jobs, merkle
from peakwatch.llm.merkle import (
    LEAF_COLUMNS,
    Manifest,
    build_manifest,
    compute_root_from_path,
    proof_digest,
)
from tests.llm.corpus import labelled, read, count_rows


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_first_key(value):
    return (0,) if value is None else (1, value)


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root and the sibling hashes on each leaf's path to the root."""
    siblings, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for path, pos in zip(siblings, positions):
            path += [
                node
                for n, node in enumerate(groups[pos // fanout])
                if n != pos % fanout
            ]
        nodes, positions = list(map(digest, groups)), [
            pos // fanout for pos in positions
        ]
    return next(iter(nodes), None), siblings


def reference_proofs(rows, fanout=8):
    sections = {}
    for row in rows:
        fields = (
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
        sections.setdefault(nulls_first_key(row[2]), []).append(
            (nulls_first_key(row[0]), digest(fields))
        )
    sections = [sorted(leaves) for _, leaves in sorted(sections.items())]
    trees = [
        reference_merkle_tree([leaf for _, leaf in leaves], fanout)
        for leaves in sections
    ]
    root, section_paths = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return Counter(
        (
            key[1] if key[0] else None,
            leaf,
            subroot,
            root,
            digest(leaf_path + section_path),
        )
        for leaves, (subroot, siblings), section_path in zip(
            sections, trees, section_paths
        )
        for (key, leaf), leaf_path in zip(leaves, siblings)
    )


def summarise_proofs(proofs_df):
    return count_rows(
        proofs_df.select("doc_id", "leaf", "subroot", "root", proof_digest("path"))
    )


def test_proofs_match_reference_and_verify(spark, labelled_dir, tmp_path):
    sections_df = jobs.dataset_manifest(spark, labelled_dir, output_dir=str(tmp_path))
    expected = reference_proofs(read(labelled_dir, "documents", *LEAF_COLUMNS))
    leaf_counts = Counter(proof[2:4] for proof in expected.elements())
    assert {
        (row.subroot, row.root): row.n_leaves for row in sections_df.collect()
    } == leaf_counts
    docs_df = jobs.read_table(spark, labelled_dir, "documents")
    verification_df = Manifest.load(spark, str(tmp_path)).verify(docs_df)
    assert summarise_proofs(verification_df.filter("verified")) == expected
    assert jobs.changed_documents(
        spark, labelled_dir, manifest_dir=str(tmp_path)
    ).isEmpty()


@pytest.mark.parametrize(
    "sizes", [[1], [10], [1, 2, 3, 4, 9, 10, 27, 28, 1, 5]], ids=len
)
def test_uneven_trees_match_reference_with_small_buckets(
    spark, configure, monkeypatch, tmp_path, sizes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(merkle, "_LEAST_BUCKET", 2)
    languages = [None, "", "a", "B", "é", "ｚ", "🙂", "a ", "aa", "-"]
    rows = [
        (lang, "web", f"text {n}")
        for lang, size in zip(languages, sizes)
        for n in range(size)
    ]
    docs_df = labelled(spark, rows).repartition(5)
    proofs_df = build_manifest(docs_df, str(tmp_path), fanout=3).proofs()
    valid_df = proofs_df.filter(compute_root_from_path("leaf", "path") == F.col("root"))
    assert summarise_proofs(valid_df) == reference_proofs(
        count_rows(docs_df, *LEAF_COLUMNS), fanout=3
    )


def test_detects_altered_removed_and_added_rows(spark, tmp_path):
    docs_df = labelled(spark, [("en", "web", "")] * 20 + [("fr", "web", "Oui")])
    manifest = build_manifest(docs_df, str(tmp_path))
    doc_id = F.col("doc_id")
    updates = {
        "text": F.when(doc_id != 3, F.col("text")),
        "source": F.when(doc_id != 20, "web"),
    }
    modified_df = (
        docs_df.withColumns(updates)
        .replace(7, 99, "doc_id")
        .union(docs_df.filter(doc_id == 5))
    )

    results = {row.doc_id: row for row in manifest.verify(modified_df).collect()}
    assert len(results) == 21
    assert {key for key, row in results.items() if not row.verified} == {3, 7, 20}
    assert results[7].folded_root is None and len(results[3].folded_root) == 64
    path = results[17].path
    ancestors = [
        (lo, hi, len(left) // 64, len(right) // 64) for lo, hi, left, right in path
    ]
    assert ancestors == [(16, 20, 1, 2), (0, 20, 2, 0), (0, 21, 0, 1)]
    changes = dict(iter(count_rows(manifest.changes(modified_df))))
    assert changes == {
        3: "altered",
        20: "altered",
        7: "removed",
        99: "added",
        5: "added",
    }
