"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch.operators.skew import fits_broadcast
from peakwatch.sources.workspace import materialize, materialize_to_parquet

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_digest() -> Column:
    """Return a 16-byte digest of the ``text`` column for identifying exact duplicates."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` that is unique even for duplicate rows, and materialize to Parquet.

    Reading the ids back from files keeps them stable across task retries.
    """
    return materialize_to_parquet(
        df.withColumn("row_id", F.monotonically_increasing_id())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for steps that materialize their results.

    Otherwise, shuffle files accumulate on executor disks until the driver runs garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits the session's threshold, otherwise a sort-merge join.

    Pass a materialized DataFrame so adaptive query execution can split skewed keys across tasks.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows in the same ``within`` group.

    Rows are range-partitioned evenly, so no task has to sort a whole group. The partition totals
    are broadcast: one row per shuffle partition, plus at most one more per group.
    """

    def prefix_sum(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value).over(window))

    partitioned = df.repartitionByRange(*within, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_keys = [*within, "_range"]
    totals = partitioned.groupBy(*range_keys).agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        *range_keys, prefix_sum(F.col("_total"), within, ["_range"]).alias("_base")
    )
    return (
        partitioned.join(F.broadcast(offsets), range_keys)
        .withColumn(output_col, F.col("_base") + prefix_sum(amount, range_keys, order))
        .drop("_range", "_base")
    )
