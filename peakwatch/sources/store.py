"""Parquet tables with exactly-once batch writes.

Both table types are plain partitioned Parquet that any engine can read. Each assumes a single
writer, which may replay any batch with its original ID after a restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.sources.folders import Folder, ScratchFolder
from peakwatch.sources.outputs import COMPACT_PARQUET_OPTIONS
from peakwatch.sources.slices import Reducer, reduce_in_slices

BatchId = int | str


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    Folder(spark, path).create()
    return spark.read.schema(schema).parquet(path)


def _replace_partitions(rows: DataFrame, path: str, partitions: Sequence[str]) -> None:
    writer = rows.write.options(
        partitionOverwriteMode="dynamic", **COMPACT_PARQUET_OPTIONS
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partitions))


def collect_partition_values(rows: DataFrame, partition_expr: Column) -> list:
    """Collect the distinct partition values, which are low-cardinality dates or bucket numbers."""
    return [value for (value,) in rows.select(partition_expr).distinct().collect()]


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the expression that derives it."""

    name: str
    type: str
    value: Column


@dataclass(frozen=True)
class MergeTable:
    """A table in which each batch rewrites only the affected partitions.

    Merged data is fully staged before the overwrite, and a commit marker records the batch as
    applied. An interrupted overwrite is recovered from the staged copy, so no data is lost and
    even additive merges never double-count a batch.
    """

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the ``touched_by`` rows map to."""
        if touched_by is None:
            return self.read_where(lambda _: F.lit(True))
        affected_partitions = collect_partition_values(
            touched_by, self.partitioning.value
        )
        return self.read_where(lambda partition: partition.isin(affected_partitions))

    def read_where(self, predicate: Callable[[Column], Column]) -> DataFrame:
        """Read the partitions whose value satisfies the predicate."""
        spec = self.partitioning
        rows = _read_parquet(
            self.spark, self.path, f"{self.schema}, {spec.name} {spec.type}"
        )
        return rows.filter(predicate(F.col(spec.name))).drop(spec.name)

    def is_applied(self, batch_id: BatchId) -> bool:
        """Recover any interrupted merge, then return whether the batch has been applied."""
        staging = self._folder("_staged")
        for staged_name in staging.names():
            self._publish(staging / staged_name, ScratchFolder.label_of(staged_name))
        return self._marker(batch_id).exists()

    def merge(
        self,
        batch_id: BatchId,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing, changes)``.

        ``merge_fn`` must return at least one row for each affected partition that was non-empty.
        """

        def merge_rows(existing: DataFrame) -> DataFrame:
            # Rebalance to coalesce small partitions into few files and split skewed ones.
            merged = merge_fn(existing, changes).withColumn(
                "_partition", self.partitioning.value
            )
            return merged.hint("rebalance", "_partition").drop("_partition")

        self._apply(batch_id, changes, merge_rows)

    def merge_by_key(
        self,
        batch_id: BatchId,
        changes: DataFrame,
        keys: Sequence[str],
        reducer: Reducer,
    ) -> None:
        """Upsert a batch, reducing existing and new rows to one per key in a single shuffle.

        The partition value must be determined by the keys.
        """

        def merge_rows(existing: DataFrame) -> DataFrame:
            rows = existing.unionByName(changes)
            return reduce_in_slices(rows, self.partitioning.value, keys, reducer)

        self._apply(batch_id, changes, merge_rows)

    def _apply(
        self,
        batch_id: BatchId,
        changes: DataFrame,
        merge_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Stage and publish the affected partitions. ``merge_rows`` must handle repartitioning."""
        if self.is_applied(batch_id):
            return
        staged = ScratchFolder(self._folder("_staged"), str(batch_id))
        try:
            rows = merge_rows(self.read(touched_by=changes))
            rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(staged.path)
            if not staged.is_complete():
                raise RuntimeError(
                    "merging needs an output committer that writes _SUCCESS files"
                )
            self._publish(staged, batch_id)
        finally:
            # Keep a fully staged but uncommitted copy so that a restart can recover from it.
            if self._marker(batch_id).exists() or not staged.is_complete():
                staged.remove()

    def _publish(self, staged: Folder, batch_id: BatchId) -> None:
        spec = self.partitioning
        marker = self._marker(batch_id)
        if not marker.exists() and staged.is_complete():
            rows = _read_parquet(self.spark, staged.path, self.schema).withColumn(
                spec.name, spec.value
            )
            _replace_partitions(rows, self.path, [spec.name])
            marker.touch()

    def _marker(self, batch_id: BatchId) -> Folder:
        return self._folder("_applied") / str(batch_id)

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table deduplicated on ``key``.

    Duplicates share a partition, so each batch is checked against only the affected partitions
    and no global key index is needed. Each batch writes its own subpartitions, which are
    overwritten if the batch is replayed.
    """

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning
    key: str

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._stored().drop(self.partitioning.name, "batch_id")

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append the rows whose key has not been written by another batch."""
        spec = self.partitioning
        is_affected = F.col(spec.name).isin(collect_partition_values(rows, spec.value))
        existing = self._stored().filter(is_affected & (F.col("batch_id") != batch_id))
        # Rows in a new partition have no stored duplicates, so they skip the anti-join's shuffle.
        in_existing_partition = spec.value.isin(
            collect_partition_values(existing, F.col(spec.name))
        ).eqNullSafe(True)
        unmatched = rows.filter(in_existing_partition).join(
            existing.select(self.key), self.key, "left_anti"
        )
        new_rows = rows.filter(~in_existing_partition).unionByName(unmatched)
        deduplicated = reduce_in_slices(
            new_rows, spec.value, [self.key], lambda df, _: df.distinct()
        )
        output = deduplicated.withColumns(
            {spec.name: spec.value, "batch_id": F.lit(batch_id)}
        )
        _replace_partitions(output, self.path, [spec.name, "batch_id"])

    def _stored(self) -> DataFrame:
        spec = self.partitioning
        schema = f"{self.schema}, {spec.name} {spec.type}, batch_id long"
        return _read_parquet(self.spark, self.path, schema)
