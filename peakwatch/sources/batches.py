"""Split archived data into batches by arrival time for backfills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.sources.journal import checksum


def split_by_arrival(
    df: DataFrame, arrival_col: str, n_batches: int
) -> dict[str, DataFrame]:
    """Split ``df`` into equal-width ``arrival_col`` intervals, oldest first, keyed by batch ID.

    Batch IDs include a checksum of the entire input. The same rows in any order produce the same
    batches and IDs, so an interrupted backfill can resume, while a different input gets different
    IDs. Rows with a null arrival time go into the first batch.
    """
    require_positive(n_batches=n_batches)
    bounds = (
        F.zeroifnull(agg_fn(F.unix_micros(arrival_col))) for agg_fn in (F.min, F.max)
    )
    n_rows, input_checksum, min_micros, max_micros = df.agg(
        F.count("*"), checksum(df), *bounds
    ).first()
    batches, remaining = [], df
    for batch_no in range(1, n_batches):
        cutoff_ts = F.timestamp_micros(
            F.lit(min_micros + (max_micros - min_micros) * batch_no // n_batches)
        )
        batches.append(
            remaining.filter(F.isnull(arrival_col) | (F.col(arrival_col) < cutoff_ts))
        )
        remaining = df.filter(F.col(arrival_col) >= cutoff_ts)
    return {
        f"{n_rows}-rows-{int(input_checksum) % 2**64:016x}-part-{batch_no}-of-{n_batches}": batch
        for batch_no, batch in enumerate([*batches, remaining], start=1)
    }
