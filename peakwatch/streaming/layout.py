"""Partitioning schemes for the materialized views."""

from datetime import date

from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.sources.store import Partitioning

DEFAULT_SITE_BUCKETS = 8


def partition_by_day(timestamp_col: str) -> Partitioning:
    """Partition by UTC date, so that a batch rewrites only the affected days."""
    return Partitioning("partition_date", "date", utc.date_of(timestamp_col))


def partition_by_end_day(end_col: str) -> Partitioning:
    """Partition intervals by UTC end date, using ``date.max`` for those still open."""
    return Partitioning(
        "partition_date", "date", F.coalesce(utc.date_of(end_col), F.lit(date.max))
    )


def partition_by_site(n_buckets: int) -> Partitioning:
    """Hash-partition by site into a fixed number of buckets, for tables with few rows per site."""
    return Partitioning("site_bucket", "long", F.pmod(F.xxhash64("pop"), n_buckets))
