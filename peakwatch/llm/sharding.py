"""Sharding by jump consistent hashing (Lamping and Veach, 2014) in native Spark expressions.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
needed. Going from ``n`` to ``n + 1`` shards moves one row in ``n + 1``, always into the new shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from peakwatch.arguments import require_between
from peakwatch.llm.frames import materialize_with_row_ids, with_exclusive_prefix_sum

MAX_SHARDS = 1 << 20

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757

# A key takes about ln(n) jumps. None of the 2**64 keys is expected to need 80 at MAX_SHARDS.
_MAX_JUMPS = 80


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, exactly matching the published algorithm."""
    require_between(1, MAX_SHARDS, n_shards=n_shards)

    def advance_state(state: Column, shard: Column) -> Column:
        return F.struct(
            _next_state(state).alias("state"), shard.cast("long").alias("shard")
        )

    def jump(acc: Column, _: Column) -> Column:
        factor = F.lit(float(1 << 31)) / (F.shiftrightunsigned(acc["state"], 33) + 1)
        target = F.floor((acc["shard"] + 1) * factor)
        return F.when(target < n_shards, advance_state(acc["state"], target)).otherwise(
            acc
        )

    jumps = F.array_repeat(F.lit(0), min(n_shards - 1, _MAX_JUMPS))
    return F.aggregate(
        jumps, advance_state(key, F.lit(0)), jump, lambda acc: acc["shard"].cast("int")
    )


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add or replace column ``name`` with each row's shard, without a shuffle.

    Integer keys are used directly, with null treated as 0; other types are hashed first. Rows with
    equal keys share a shard.
    """
    is_integral = isinstance(df.select(key).schema[0].dataType, IntegralType)
    long_key = F.zeroifnull(F.col(key).cast("long")) if is_integral else F.xxhash64(key)
    return df.withColumn(name, jump_hash(long_key, n_shards))


def find_moved_rows(
    df: DataFrame, n_shards: int, n_grown: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when shards are added."""
    require_between(n_shards, MAX_SHARDS, n_grown=n_grown)
    assigned_df = assign_shards(
        assign_shards(df, n_shards, key), n_grown, key, "grown_shard"
    )
    return assigned_df.filter(F.col("grown_shard") >= n_shards)


def with_slots(
    sharded_df: DataFrame, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot``, a consecutive zero-based row number within each ``shard``.

    Nulls sort first and tied rows get consecutive slots. Each shard is spread over multiple tasks.
    """
    packed_df = sharded_df.select(
        "shard", F.struct(*order_by).alias("order"), F.struct("*").alias("row")
    )
    numbered_df = with_exclusive_prefix_sum(
        materialize_with_row_ids(packed_df),
        "slot",
        F.lit(1),
        ["order", "row_id"],
        within=["shard"],
    )
    row_with_slot = F.col("row").withField("slot", F.col("slot"))
    return numbered_df.select(row_with_slot.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet table partitioned by shard, splitting large shards across files."""
    sharded_df = assign_shards(df, n_shards, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _next_state(state: Column) -> Column:
    """Compute ``state * _MULTIPLIER + 1`` modulo 2**64.

    Uses 22-bit limbs because integer overflow raises an error in ANSI mode.
    """
    mask = (1 << 22) - 1
    x0, x1, x2 = (
        F.shiftrightunsigned(state, shift).bitwiseAND(mask) for shift in (0, 22, 44)
    )
    m0, m1, m2 = (_MULTIPLIER >> shift & mask for shift in (0, 22, 44))
    low = x0 * m0 + 1
    middle = x0 * m1 + x1 * m0 + F.shiftright(low, 22)
    high = x0 * m2 + x1 * m1 + x2 * m0 + F.shiftright(middle, 22)
    return (
        F.shiftleft(high, 44)
        .bitwiseOR(F.shiftleft(middle.bitwiseAND(mask), 22))
        .bitwiseOR(low.bitwiseAND(mask))
    )
