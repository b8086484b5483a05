"""Data skew detection and skew-aware joins.

One site, or the duplicates of one reading, may account for a third of a table. Lookup tables also
grow with the network, so their size is checked before they are broadcast.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.sources.workspace import materialize

MAX_GROUP_ROWS_SETTING = "spark.peakwatch.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# Cap on the number of groups treated as skewed, which bounds the broadcast of their keys.
MAX_SKEWED_GROUPS = 100_000

# Estimated hash table memory per value, excluding string contents.
_BYTES_PER_VALUE = 16


class SkewedGroups(NamedTuple):
    """The keys and ``count`` of each skewed group, and their approximate total row count."""

    sizes: DataFrame
    n_rows: int


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> SkewedGroups | None:
    """Return the skewed groups, or ``None`` if there are none. Scans only the key columns."""
    group_size = F.col("count")
    large_groups = materialize(
        df.groupBy(*keys).count().filter(group_size > max_group_rows(df.sparkSession))
    )
    n_rows = large_groups.agg(F.sum(group_size)).first()[0]
    if not n_rows:
        return None
    # Enforces the cap: fewer than MAX_SKEWED_GROUPS groups can exceed this fraction of the rows.
    return SkewedGroups(
        large_groups.filter(group_size > n_rows / MAX_SKEWED_GROUPS), n_rows
    )


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a table of string and fixed-width columns is within the broadcast threshold."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    string_bytes = (F.zeroifnull(F.octet_length(name)) for name in string_cols)
    row_bytes = sum(string_bytes, F.lit(_BYTES_PER_VALUE * len(df.columns)))
    estimated_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return estimated_bytes <= _broadcast_limit(df.sparkSession)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left or left semi join, salting skewed sites to spread them across tasks.

    ``join_keys`` must include ``pop``. Only the lookup rows for skewed sites are replicated.
    """
    skewed_groups = find_skewed_groups(df, ["pop"])
    if skewed_groups is None:
        return df.join(lookup_df, list(join_keys), how)
    n_salts = F.ceil(F.col("count") / max_group_rows(df.sparkSession))
    salt_counts = skewed_groups.sizes.select(
        F.col("pop").alias("_heavy"), n_salts.cast("int").alias("_salts")
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        joined = input_df.join(
            F.broadcast(salt_counts), F.col("pop").eqNullSafe(F.col("_heavy")), "left"
        )
        return joined.fillna({"_salts": 1}).drop("_heavy")

    # Salting by input partition ID also spreads exact duplicates and is stable across task retries.
    row_salt = F.spark_partition_id() % F.col("_salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted = with_salt_count(df).withColumn("_salt", row_salt).drop("_salts")
    replicated = (
        with_salt_count(lookup_df).withColumn("_salt", all_salts).drop("_salts")
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, otherwise a ``salted_join``."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)
