"""Checkpoints for long-running jobs, so that a rerun after a failure skips completed steps.

Each step's result is keyed by its dependencies: the checksums of its input tables and the values of
its settings. A run with different data or settings therefore never reuses it. Code changes do not
invalidate checkpoints, so use a new folder for each release of a job.

Each attempt writes to its own folder and is reused only once that folder is marked complete.
Nothing is overwritten, and two runs may share a journal.
"""

import hashlib
import json
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.sources.folders import Folder, ScratchFolder

logger = logging.getLogger(__name__)


def checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for a checksum of ``df`` that is independent of row order.

    Row hashes are summed because duplicates would cancel out under XOR. Null indicators are hashed
    too, because Spark's hash functions skip nulls.
    """
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return F.zeroifnull(F.sum(row_hash.cast("decimal(38, 0)")))


class Journal:
    """A folder of checkpointed step results."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def given(self, name: str, *inputs: object) -> "Journal":
        """Return a nested journal keyed by the given input tables and settings.

        Each table is scanned once for its checksum. Settings are serialised as JSON, falling back
        to ``repr``.
        """
        serialized_inputs = json.dumps(inputs, default=_fingerprint, sort_keys=True)
        cache_key = hashlib.sha256(serialized_inputs.encode()).hexdigest()[:20]
        return Journal(self._spark, f"{self._folder.path}/{name}-{cache_key}")

    def table(self, step: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the step's Parquet checkpoint, computing it first if no attempt has completed."""
        for name in self._folder.names():
            previous_attempt = self._folder / name
            if ScratchFolder.label_of(name) == step and previous_attempt.is_complete():
                logger.info(
                    "Step %s is already finished in %s", step, previous_attempt.path
                )
                return self._spark.read.parquet(previous_attempt.path)
        with ScratchFolder(self._folder, step).until_complete() as attempt:
            compute().write.parquet(attempt.path)
        return self._spark.read.parquet(attempt.path)


def _fingerprint(value: object) -> object:
    if not isinstance(value, DataFrame):
        return repr(value)
    df = value.toDF(*(f"column_{index}" for index in range(len(value.columns))))
    # Spark does not support hashing map types, so convert them to JSON first.
    df = df.withColumns(
        {name: F.to_json(name) for name, dtype in df.dtypes if "map<" in dtype}
    )
    return [
        value.schema.simpleString(),
        *map(int, df.agg(F.count("*"), checksum(df)).first()),
    ]
