"""Numeric column helpers for doubles that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Differences below this are floating-point noise rather than real changes in traffic.
FLOAT_TOLERANCE = 1e-9


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity); null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def median_of_sorted(sorted_values: ColumnOrName) -> Column:
    """Return the median of a sorted array, averaging the middle two values if its size is even."""
    size = F.size(sorted_values)
    lower, upper = (
        F.get(sorted_values, F.shiftright(count, 1)) for count in (size - 1, size)
    )
    return (lower + upper) / 2


def deterministic_uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) by hashing the seed and the key columns.

    Unlike ``rand``, it does not depend on partitioning, so a retried task produces the same values.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 32) / float(2**32)


def collect_ordered(order_col: str, value: ColumnOrName) -> Column:
    """Collect a group's values into an array sorted by ``order_col``. Groups must be bounded."""
    pairs = F.collect_list(
        F.named_struct(F.lit("position"), order_col, F.lit("value"), value)
    )
    return F.sort_array(pairs)["value"]
