"""Test jump consistent hashing against the published algorithm."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peakwatch.llm import jobs, sharding
from tests.llm.corpus import read, count_rows


def jump(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 2, 24, sharding.MAX_SHARDS])
def test_shards_match_reference_for_boundary_and_random_keys(spark, n_shards):
    rng = random.Random(0)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "doc_id long")
    expected = {(key, jump(key, n_shards)) for key in keys}
    assert set(count_rows(sharding.assign_shards(df, n_shards))) == expected


def test_assigns_shard_and_slot_to_every_document(spark, corpus_dir):
    result_df = jobs.document_shards(spark, corpus_dir)
    docs = read(corpus_dir, "documents", "doc_id", "text")
    rows = [(key, (text or "").encode()) for key, text in docs]
    assert count_rows(
        result_df, "doc_id", "size", "text_crc32", "shard", "grown_shard"
    ) == Counter(
        (key, len(text) + 8, zlib.crc32(text), jump(key or 0, 24), jump(key or 0, 25))
        for key, text in rows
    )
    shard_sizes = count_rows(result_df, "shard")
    expected_slots = Counter(
        (shard, slot) for (shard,), size in shard_sizes.items() for slot in range(size)
    )
    assert count_rows(result_df, "shard", "slot") == expected_slots


def test_adding_shards_moves_proportional_fraction_of_rows(spark):
    df = spark.range(20_000).select(F.concat(F.lit("name"), "id").alias("name"))
    sharded_df = sharding.assign_shards(df, 8, key="name")
    resharded_df = sharding.assign_shards(
        sharded_df, 10, key="name", name="grown_shard"
    )
    moved_df = sharding.find_moved_rows(df, 8, 10, key="name")
    assert count_rows(moved_df) == count_rows(
        resharded_df.filter("shard != grown_shard")
    )
    assert moved_df.count() == pytest.approx(4000, rel=0.05)


def test_hot_key_slots_are_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(3000).select(F.lit(5).alias("doc_id"), F.lit("old").alias("slot"))
    slots_df = sharding.with_slots(sharding.assign_shards(df, 4))
    assert sorted(count_rows(slots_df, "slot").elements()) == [
        (slot,) for slot in range(3000)
    ]
    assert (
        len(
            {
                partition_id
                for partition_id, _ in count_rows(
                    slots_df.select(F.spark_partition_id(), "slot")
                )
            }
        )
        > 1
    )


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharding.write_shards(spark.range(100), str(tmp_path / "shards"), 3, key="id")
    actual = count_rows(spark.read.parquet(str(tmp_path / "shards" / "shard=2")))
    assert actual == Counter((key,) for key in range(100) if jump(key, 3) == 2)
