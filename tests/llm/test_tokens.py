"""Test that token stores and packed sequences exactly match the tokenizer output."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from peakwatch.llm import jobs, packing, token_store
from peakwatch.llm.tokens import TextEncoder
from tests.llm.corpus import documents, generate_text, read, count_rows, to_tuples


def reference_token_ids(tokenizer_file, texts, end_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def byte_file(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return tokenizer_dir / "word_bpe_49k.json"


@pytest.fixture
def context_file(byte_file, tmp_path):
    """Save a tokenizer that adds a prefix space, so its input cannot be split before encoding."""
    tokenizer = Tokenizer.from_file(str(byte_file))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return tmp_path / "tokenizer.json"


@pytest.mark.parametrize("vocabulary", ["byte_file", "word_file", "context_file"])
def test_word_cache_preserves_token_ids(request, spark, vocabulary):
    tokenizer_file = request.getfixturevalue(vocabulary)
    rng = random.Random(0)
    symbols = [*" \n\t.,'sa1É  ́é中Σ\0\1!#", "<|endoftext|>"]
    encoder = TextEncoder(spark, tokenizer_file, end_id=7)
    for _ in range(2):
        texts = [
            None,
            *("".join(rng.choices(symbols, k=rng.randrange(14))) for _ in range(3000)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == reference_token_ids(
            tokenizer_file, texts, 7
        )


def test_token_store_contains_all_documents_in_id_order(spark, corpus_dir, byte_file):
    rows = read(corpus_dir, "documents", "doc_id", "text")
    encoded = reference_token_ids(byte_file, [text for _, text in rows], 0)
    actual = jobs.token_files(spark, corpus_dir).toArrow().sort_by("start")
    assert Counter(to_tuples(actual.drop_columns("start"))) == Counter(
        (doc_id, len(ids), checksum(ids)) for (doc_id, _), ids in zip(rows, encoded)
    )
    assert (
        actual["start"].to_pylist()
        == [0, *accumulate(actual["n_tokens"].to_pylist())][:-1]
    )
    assert actual["doc_id"] == actual["doc_id"].sort(null_placement="at_start")


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_and_range_reads(
    spark, tmp_path, byte_file, encoding, stored_as
):
    texts = [generate_text(seed, 60) for seed in range(600)]
    path = str(tmp_path)
    layout = token_store.TokenLayout(encoding, row_group_bytes=32_000, page_rows=10)
    encoder = TextEncoder(spark, byte_file, end_id=0)
    token_store.write_tokens(documents(spark, texts), path, encoder, layout)

    footers = [
        pq.ParquetFile(file).metadata
        for file in (tmp_path / "tokens").glob("*.parquet")
    ]
    assert sum(footer.num_row_groups for footer in footers) > len(footers)
    doc_id_column, token_column = (footers[0].row_group(0).column(i) for i in (0, 4))
    assert (
        stored_as in token_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and token_column.has_offset_index

    stream = [
        token for ids in reference_token_ids(byte_file, texts, 0) for token in ids
    ]
    for start, stop in [
        (0, 1),
        (5000, 7048),
        (len(stream) - 3, 10**12),
        (10**9, 10**9 + 5),
    ]:
        rows = (
            token_store.read_token_range(spark, path, start, stop)
            .orderBy("start")
            .collect()
        )
        assert [token for row in rows for token in row.token_ids] == stream[start:stop]


def test_reads_token_range_across_shards(spark, tmp_path, byte_file, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    texts = [generate_text(seed, 5) for seed in range(80)]
    path = str(tmp_path)
    token_store.write_tokens(
        documents(spark, texts), path, TextEncoder(spark, byte_file, 0)
    )
    assert token_store.read_manifest(spark, path).count() > 3
    stream = [
        token for ids in reference_token_ids(byte_file, texts, 0) for token in ids
    ]
    rows = (
        token_store.read_token_range(spark, path, 333, 1111).orderBy("start").collect()
    )
    assert [token for row in rows for token in row.token_ids] == stream[333:1111]


def test_packed_segments_fill_sequences_and_reconstruct_documents(
    spark, corpus_dir, word_file
):
    docs_df = jobs.read_table(spark, corpus_dir, "documents")
    position, reconstructed = 0, []
    for segment in sorted(
        jobs.pack(docs_df).collect(), key=lambda row: (row.sequence_id, row.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        assert (
            segment.offset + segment.length <= 2048
            and segment.ids_crc32 == checksum(segment.token_ids)
        )
        if segment.start == 0:
            reconstructed.append((segment.doc_id, segment.doc_tokens, []))
        assert segment.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(segment.token_ids)
        position += segment.length
    rows = read(corpus_dir, "documents", "doc_id", "text")
    encoded = reference_token_ids(word_file, [text for _, text in rows], 1)
    expected = [(doc_id, len(ids), ids) for (doc_id, _), ids in zip(rows, encoded)]
    assert sorted(reconstructed, key=repr) == sorted(expected, key=repr)


def test_packing_groups_topics_regardless_of_input_partitioning(spark, byte_file):
    rng = random.Random(0)
    topics = [generate_text(seed, 12).split() for seed in range(4)]
    docs_df = documents(
        spark, [" ".join(rng.choices(topics[n % 4], k=80)) for n in range(200)]
    )
    encoder = TextEncoder(spark, byte_file, end_id=0)
    packed_df = packing.pack_documents(docs_df, encoder, 500)
    repacked_df = packing.pack_documents(docs_df.repartition(5), encoder, 500)
    positions = count_rows(packed_df, "sequence_id", "offset", "doc_id")
    assert positions == count_rows(repacked_df, "sequence_id", "offset", "doc_id")
    assert len(list(groupby(doc_id % 4 for _, _, doc_id in sorted(positions)))) < 25

    sequences = (
        packing.assemble_sequences(packed_df, -1, 500).orderBy("sequence_id").collect()
    )
    assert {len(sequence.token_ids) for sequence in sequences} == {500}
    assert [sequence.token_ids.count(-1) for sequence in sequences[:-1]] == [0] * len(
        sequences[1:]
    )
    assert sequences[-1].token_ids.index(-1) == sequences[-1].n_tokens


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
