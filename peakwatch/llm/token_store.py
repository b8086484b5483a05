"""Store a tokenised corpus as Parquet list columns that support selective reads.

A store is a directory with two tables. ``tokens`` has one row per document, in files (shards)
range-partitioned by ``doc_id``. ``manifest`` has one row per shard and is written last, so a
store without it is incomplete. Row groups and pages are small and sorted, and every column has a
page index: a filter on ``doc_id`` or a token range reads only the matching pages, and a
query that does not select ``token_ids`` reads no token ids at all.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.llm.arrays import slice_batches, to_lists
from peakwatch.llm.frames import text_or_empty
from peakwatch.llm.tokens import TextEncoder

# ``position`` is the document's token offset within its shard.
_SCHEMA = "doc_id long, shard int, position long, n_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet encoding and size settings for token ids.

    ``dictionary`` bit-packs indices into a per-row-group dictionary and is more compact for
    natural text. ``delta`` packs differences and lets a reader decode each page independently.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 256

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, got {self.encoding!r}"
            )
        require_positive(
            row_group_bytes=self.row_group_bytes,
            page_bytes=self.page_bytes,
            page_rows=self.page_rows,
        )

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Spark Parquet writer options. Version 2 delta-encodes non-dictionary columns."""
        return {
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_tokens(
    docs_df: DataFrame,
    path: str,
    encoder: TextEncoder,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Encode every document and write a store to ``path``, which must not already contain one.

    There is one shard per shuffle partition. A null or empty text is stored as just the end token.
    Rows are not deduplicated; null ids sort first, and rows with the same id are ordered by text
    hash. Texts are never truncated, other columns are ignored regardless of their names, and
    empty input produces an empty store.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        position = 0
        for batch in slice_batches(batches):
            token_ids, bounds = encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "position": position + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": to_lists(token_ids, bounds),
                }
            )
            position += len(token_ids)

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sorted_df = (
        texts_df.withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    sorted_df.mapInArrow(encode, _SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")
    _build_shard_manifest(_read_stored_rows(docs_df.sparkSession, path)).write.parquet(
        f"{path}/manifest"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``."""
    return _with_start_offset(
        _read_stored_rows(spark, path), read_manifest(spark, path)
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per shard with its id range, document and token counts, and token offset."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the global token range ``[start, stop)`` as ``read_tokens`` rows trimmed to it."""
    manifest_df = read_manifest(spark, path)
    shard_start = F.col("first_token")
    overlapping_df = manifest_df.filter(
        (shard_start < stop) & (shard_start + F.col("n_tokens") > start)
    )
    min_shard, max_shard, lower_bound, upper_bound = overlapping_df.agg(
        F.min("shard"),
        F.max("shard"),
        F.min_by(start - shard_start - F.col("longest"), "shard"),
        F.max_by(stop - shard_start, "shard"),
    ).first()
    shard = F.col("shard")
    position = F.col("position")
    candidates_df = _read_stored_rows(spark, path).filter(
        ((shard > min_shard) | ((shard == min_shard) & (position > lower_bound)))
        & ((shard < max_shard) | ((shard == max_shard) & (position < upper_bound)))
    )
    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
    token_ids = F.slice(
        "token_ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    return (
        _with_start_offset(candidates_df, manifest_df)
        .filter(length > 0)
        .select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            token_ids.alias("token_ids"),
        )
    )


def _read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{path}/tokens")


def _build_shard_manifest(tokens_df: DataFrame) -> DataFrame:
    shards_df = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.max("n_tokens").alias("longest"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return shards_df.withColumn(
        "first_token", F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    )


def _with_start_offset(tokens_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    # Safe to broadcast: twelve bytes per file is smaller than Spark's own listing of those files.
    offsets_df = F.broadcast(manifest_df.select("shard", "first_token"))
    start = (F.col("first_token") + F.col("position")).alias("start")
    return tokens_df.join(offsets_df, "shard").select(
        "doc_id", start, "n_tokens", "token_ids"
    )
