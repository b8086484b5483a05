"""Skew-aware row numbering, trailing windows and exact quantiles.

A window partitioned by site sends all of a site's raw readings to one task, and one site may hold
a third of the table. Group sizes are therefore checked first. Non-skewed groups use a plain window.
Skewed groups are range-partitioned and sorted, numbered using per-partition offsets and split into
blocks that overlap by the lookback, which gives exactly the same result as a single window.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peakwatch.arguments import require_between
from peakwatch.functions.numeric import integer_divide
from peakwatch.operators.skew import find_skewed_groups, max_group_rows
from peakwatch.sources.workspace import materialize

# Together with the limit on skewed groups, this caps the size of the broadcast offsets table.
_MAX_SORT_TASKS = 100_000

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend the window frame to the entire partition, reusing the window's sort order."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``pos``, the zero-based row number within each group, and ``n_rows``, the group size.

    Rows that tie on ``order_by`` get consecutive positions. Keys must not be null.
    """
    non_skewed, skewed = _number_rows_by_group(df, keys, order_by)
    return non_skewed if skewed is None else non_skewed.unionByName(skewed)


def apply_lookback_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    step: WindowStep,
) -> DataFrame:
    """Apply ``step(df, window)``, whose window functions read at most ``lookback`` preceding rows.

    ``step`` receives the ``with_position`` columns. It may add columns but must keep existing ones.
    """
    non_skewed, skewed = _number_rows_by_group(df, keys, order_by)
    result = step(non_skewed, Window.partitionBy(*keys).orderBy(*order_by))
    if skewed is None:
        return result
    block_size = max(max_group_rows(df.sparkSession) // 10, lookback, 1)
    primary_block = integer_divide("pos", block_size)
    last_overlap_block = integer_divide(F.col("pos") + lookback, block_size)
    blocks = skewed.withColumn(
        "_block", F.explode(F.sequence(primary_block, last_overlap_block))
    )
    block_results = step(blocks, Window.partitionBy("_block", *keys).orderBy("pos"))
    return result.unionByName(
        block_results.filter(F.col("_block") == primary_block).drop("_block")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``previous``, the value of ``column`` in the preceding row of the group."""
    return apply_lookback_window(
        df,
        keys,
        order_by,
        lookback=1,
        step=lambda numbered, window: numbered.withColumn(
            "previous", F.lag(column).over(window)
        ),
    )


def with_overall_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``pos`` and ``n_rows`` over the whole table, without shuffling to a single partition."""
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    single_group = df.withColumn("_group", F.lit(0))
    return _number_rows_across_partitions(
        single_group, ["_group"], order_by, n_partitions
    ).drop("_group")


def interpolated_quantile(column: str, quantile: float) -> Column:
    """Build an exact quantile aggregate for groups ordered by ``column`` with ``with_position``."""
    require_between(0, 1, quantile=quantile)
    target_pos = quantile * (F.col("n_rows") - 1)
    is_lower_row = F.isnotnull(column) & (F.col("pos") == F.floor(target_pos))
    lower = F.max(F.when(is_lower_row, F.col(column)))
    upper = F.max(F.when(F.col("pos") == F.ceil(target_pos), F.col(column)))
    return lower + (upper - lower) * F.max(
        F.when(is_lower_row, target_pos - F.col("pos"))
    )


def _number_rows_by_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return numbered rows as ``(non_skewed, skewed)``; ``skewed`` is None if no group is skewed."""
    non_skewed, skewed = df, None
    if skewed_groups := find_skewed_groups(df, keys):
        skewed_keys = F.broadcast(skewed_groups.sizes.select(*keys))
        n_partitions = math.ceil(skewed_groups.n_rows / max_group_rows(df.sparkSession))
        non_skewed = df.join(skewed_keys, list(keys), "left_anti")
        skewed_rows = df.join(skewed_keys, list(keys), "left_semi")
        skewed = _number_rows_across_partitions(
            skewed_rows, keys, order_by, n_partitions
        )

    window = Window.partitionBy(*keys).orderBy(*order_by)
    position_columns = {
        "pos": F.row_number().over(window).cast("long") - 1,
        "n_rows": F.count("*").over(unbounded_window(window)),
    }
    return non_skewed.withColumns(position_columns), skewed


def _number_rows_across_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_partitions: int
) -> DataFrame:
    # The tie-breaker lets heavily duplicated rows spread over several range partitions. Sorting
    # first keeps the generated IDs deterministic across task retries.
    with_tie_breaker = df.sortWithinPartitions(*order_by, *df.columns).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    partitioned = materialize(
        with_tie_breaker.repartitionByRange(
            min(n_partitions, _MAX_SORT_TASKS), *keys, *order_by, "_serial"
        )
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_task": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offset_window = Window.partitionBy(*keys).orderBy("_task")
    rows_before = F.sum("size").over(offset_window) - F.col("size")
    offsets = (
        partitioned.groupBy(*keys, "_task")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .select(
            *keys,
            "_task",
            (rows_before - F.col("first_serial")).alias("_offset"),
            F.sum("size").over(unbounded_window(offset_window)).alias("n_rows"),
        )
    )
    return (
        partitioned.join(F.broadcast(offsets), [*keys, "_task"])
        .withColumn("pos", F.col("_serial") + F.col("_offset"))
        .drop("_task", "_serial", "_offset")
    )
