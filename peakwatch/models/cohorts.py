"""Gradient boosting per cohort of series, so that all rounds need only one pass over the data.

Training one ensemble across the cluster takes a Spark job per tree level. Instead, series are
hash-partitioned into cohorts of roughly equal size, regardless of network size. Every cohort starts
from the same shared trees and runs its remaining rounds on all its rows within a single task. The
per-cohort trees stay in a DataFrame and are cogrouped with the input rows at prediction time.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from peakwatch.models.rounds import GradientBooster
from peakwatch.models.trees import NODE_SCHEMA, TreeEnsemble
from peakwatch.sources.workspace import materialize, materialize_to_parquet

# Target cohort size: enough samples per leaf, but small enough for the bins to fit in CPU cache.
COHORT_ROWS = 1 << 16

Predictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Cohorts:
    """A hash partitioning of the series identified by ``keys`` into ``count`` cohorts."""

    keys: Sequence[str]
    count: int

    @classmethod
    def for_rows(cls, keys: Sequence[str], n_rows: int) -> "Cohorts":
        """Create a partitioning sized for ``n_rows`` training rows."""
        return cls(keys, max(math.ceil(n_rows / COHORT_ROWS), 1))

    def number(self) -> Column:
        """Return each row's cohort ID, computed from the hash of its series keys."""
        return F.pmod(F.xxhash64(*self.keys), self.count).cast("int")

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the rows into one partition per cohort."""
        return df.repartitionById(self.count, self.number())

    def lay_out(self, partitioned_df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Materialize the cohort ID, label ``y`` and features in a deterministic order.

        The input must already be partitioned by ``deal``.
        """
        training_df = partitioned_df.select(
            self.number().alias("cohort"), "y", *features
        )
        return materialize(training_df.sortWithinPartitions("y", *features))


@dataclass(frozen=True)
class CohortTrees:
    """Trees common to all cohorts (``shared``) and a DataFrame of per-cohort trees (``own``)."""

    cohorts: Cohorts
    shared: TreeEnsemble
    own: DataFrame

    @classmethod
    def grow(
        cls,
        cohorts: Cohorts,
        df: DataFrame,
        shared: TreeEnsemble,
        booster: GradientBooster,
    ) -> "CohortTrees":
        """Train per-cohort trees on the residuals of the shared ensemble.

        ``df`` must be the output of ``Cohorts.lay_out``.
        """

        def train_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(filter(len, batches)):
                table = pa.Table.from_batches(batches)
                features = _to_matrix(table.drop_columns(["cohort", "y"]))
                residual = table["y"].to_numpy() - shared.predictor()(features)
                if nodes := booster.run(features, residual, first_tree=shared.n_trees):
                    columns = [pa.repeat(table["cohort"][0], len(nodes)), *zip(*nodes)]
                    yield pa.record_batch(columns, schema=arrow_schema)

        schema = df.sparkSession.createDataFrame(
            [], f"cohort int, {NODE_SCHEMA}"
        ).schema
        arrow_schema = to_arrow_schema(schema)
        return cls(
            cohorts, shared, materialize_to_parquet(df.mapInArrow(train_cohort, schema))
        )

    @classmethod
    def from_table(cls, nodes: DataFrame, keys: Sequence[str]) -> "CohortTrees":
        """Load the output of ``to_table``. Without a ``cohort`` column, all trees are shared."""
        if "cohort" not in nodes.columns:
            nodes = nodes.withColumn("cohort", F.lit(None).cast("int"))
        cohorts = Cohorts(keys, nodes.schema["cohort"].metadata.get("count", 1))
        shared = TreeEnsemble.from_table(nodes.where(F.isnull("cohort")).drop("cohort"))
        return cls(cohorts, shared, nodes.where(F.isnotnull("cohort")))

    def to_table(self) -> DataFrame:
        """Return all nodes with a ``cohort`` column, which is null for shared trees."""
        shared = self.shared.to_table(self.own.sparkSession)
        nodes = self.own.unionByName(shared, allowMissingColumns=True)
        return nodes.withMetadata("cohort", {"count": self.cohorts.count})

    def of(self, cohort: int) -> TreeEnsemble:
        """Collect one cohort's full ensemble, including the shared trees, to the driver."""
        return _merge_ensemble(
            self.shared, self.own.where(F.col("cohort") == cohort).toArrow()
        )

    def with_output(
        self, df: DataFrame, name: str, features: Sequence[str]
    ) -> DataFrame:
        """Add a prediction column by applying each cohort's ensemble to the feature columns."""

        def predict_cohort(predict: Predictor, cohort_rows: pa.Table) -> pa.Array:
            return pa.array(predict(_to_matrix(cohort_rows.select(features))))

        return self.with_column(df, name, "double", predict_cohort)

    def with_column(
        self,
        df: DataFrame,
        name: str,
        data_type: str,
        compute: Callable[[Predictor, pa.Table], pa.Array],
    ) -> DataFrame:
        """Add a column that is computed from each cohort's predictor and rows."""
        shared = self.shared
        keyed_df = df.withColumn("_cohort", self.cohorts.number())
        schema = keyed_df.withColumn(
            name, F.lit(None).cast(data_type)
        ).schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def append_column(cohort_rows: pa.Table, nodes: pa.Table) -> pa.Table:
            if not len(cohort_rows):
                return arrow_schema.empty_table()
            values = compute(_merge_ensemble(shared, nodes).predictor(), cohort_rows)
            return cohort_rows.append_column(name, values).cast(arrow_schema)

        cogrouped = keyed_df.groupBy("_cohort").cogroup(self.own.groupBy("cohort"))
        return (
            cogrouped.applyInArrow(append_column, schema)
            .toDF(*schema.names)
            .drop("_cohort")
        )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy().astype(float) for column in table.columns]
    )


def _merge_ensemble(shared: TreeEnsemble, cohort_nodes: pa.Table) -> TreeEnsemble:
    if not len(cohort_nodes):
        return shared
    nodes = pd.concat([shared.nodes, cohort_nodes.drop_columns("cohort").to_pandas()])
    return TreeEnsemble(nodes.sort_values(["tree", "node"], ignore_index=True))
