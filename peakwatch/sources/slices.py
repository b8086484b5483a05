"""Reduce rows by key and repartition them for a partitioned write in a single shuffle.

A *slice* is a task-sized hash bucket of one table partition's keys. Aggregating within slices
yields few output files without a second shuffle, and avoids map-side sort or hash aggregation.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.operators.skew import max_group_rows

ROWS_PER_SLICE = 250_000

# Number of hash buckets per partition used to detect heavily duplicated keys.
_PROBES = 64

# Returns one row per key with the same columns. Reducing in stages must give the same result.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]


def reduce_in_slices(
    rows: DataFrame, partition_expr: Column, keys: Sequence[str], reducer: Reducer
) -> DataFrame:
    """Return ``reducer(rows, keys)``, with each table partition in as few tasks as its size allows.

    If keys are heavily duplicated, the rows are first pre-aggregated with a map-side combine.
    """
    spark = rows.sparkSession
    key_hash = F.xxhash64(*keys)
    n_rows = F.col("n_rows")
    total_rows, max_partition_rows, n_duplicate_rows = (
        rows.groupBy(partition_expr.alias("partition"), F.pmod(key_hash, _PROBES))
        .agg(
            F.count("*").alias("n_rows"),
            F.approx_count_distinct(key_hash, 0.15).alias("n_keys"),
        )
        .withColumn("n_repeated", F.when(n_rows > 3 * F.col("n_keys"), n_rows))
        .groupBy("partition")
        .agg(F.sum(n_rows).alias("n_rows"), F.sum("n_repeated").alias("n_repeated"))
        .agg(*map(F.zeroifnull, (F.sum(n_rows), F.max(n_rows), F.sum("n_repeated"))))
        .first()
    )
    if n_duplicate_rows > max_group_rows(spark):
        rows = reducer(rows, keys)
    bucket = F.pmod(key_hash, max(math.ceil(max_partition_rows / ROWS_PER_SLICE), 1))
    sliced = rows.withColumn("_slice", F.hash(partition_expr, bucket))
    n_tasks = math.ceil(total_rows / ROWS_PER_SLICE)
    is_small = n_tasks <= spark.sparkContext.defaultParallelism
    sliced = (
        sliced.repartition("_slice")
        if is_small
        else sliced.repartition(n_tasks, "_slice")
    )
    return reducer(sliced, ["_slice", *keys]).drop("_slice")
