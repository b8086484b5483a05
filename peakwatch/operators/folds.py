"""Expanding-window train/test splits for backtesting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import integer_divide
from peakwatch.operators.series import head


@dataclass(frozen=True)
class WalkForward:
    """Fold k trains on the first ``initial + k * horizon`` rows and is tested on the next horizon.

    If ``initial_train_size`` is None, the last fold is aligned to the end of the series. If
    ``n_folds`` is None, as many folds as fit are generated. Folds with an incomplete test window
    are always dropped.
    """

    horizon: int = 24
    n_folds: int | None = 4
    initial_train_size: int | None = None

    def __post_init__(self) -> None:
        if self.n_folds is None and self.initial_train_size is None:
            raise ValueError("give n_folds, initial_train_size or both")
        require_positive(
            **{name: size for name, size in vars(self).items() if size is not None}
        )

    @classmethod
    def holdout(cls, horizon: int) -> "WalkForward":
        """Create a single fold that holds out the last ``horizon`` rows of each series."""
        return cls(horizon, n_folds=1)

    def required_length(self, min_history: int) -> int:
        """Return the minimum series length to backtest a model that needs ``min_history`` rows."""
        if self.initial_train_size is None:
            return min_history + self.n_folds * self.horizon
        if self.initial_train_size < min_history:
            raise ValueError(
                f"initial_train_size must be at least {min_history}, got {self.initial_train_size}"
            )
        return self.initial_train_size + self.horizon

    def train_size(self, fold: Column | int = 0) -> Column:
        """Return a fold's training row count as an expression that may reference ``n_obs``."""
        if self.initial_train_size is None:
            initial = F.col("n_obs") - self.n_folds * self.horizon
        else:
            initial = F.lit(self.initial_train_size).cast("long")
        return initial + fold * self.horizon

    def folds(self, extents: DataFrame) -> DataFrame:
        """Compute the fold boundaries for each row of ``series_extents``."""
        n_train = self.train_size(F.col("fold"))

        def timestamp_at(position: Column) -> Column:
            return utc.shift("first_ts", position, F.col("period_us"))

        return self._per_fold(extents).select(
            "pop",
            "fold",
            n_train.alias("n_train"),
            timestamp_at(n_train - 1).alias("train_end_ts"),
            timestamp_at(n_train).alias("test_start_ts"),
            timestamp_at(n_train + self.horizon - 1).alias("test_end_ts"),
        )

    def training_rows(self, series: DataFrame) -> DataFrame:
        """Return one training series per site and ``fold``."""
        return head(self._per_fold(series), self.train_size(F.col("fold")))

    def ending_fold(self) -> Column:
        """Return the fold whose training window ends at the current series row, or null."""
        offset = F.col("pos") + 1 - self.train_size()
        fold = integer_divide(offset, self.horizon).cast("int")
        is_train_end = (
            (offset >= 0) & (offset % self.horizon == 0) & (fold < self._fold_count())
        )
        return F.when(is_train_end, fold)

    def test_rows(self, series: DataFrame) -> DataFrame:
        """Return the test rows with ``fold``, a 1-based ``step`` and ``y`` copied to ``actual``."""
        offset = F.col("pos") - self.train_size()
        is_test_row = (offset >= 0) & (offset < self._fold_count() * self.horizon)
        return series.filter(is_test_row).withColumns(
            {
                "fold": integer_divide(offset, self.horizon).cast("int"),
                "step": (offset % self.horizon + 1).cast("int"),
                "actual": F.col("y"),
            }
        )

    def _fold_count(self) -> Column:
        max_folds = integer_divide(F.col("n_obs") - self.train_size(), self.horizon)
        fold_count = F.least(max_folds, F.lit(self.n_folds).cast("long")).cast("int")
        return F.when(self.train_size() > 0, fold_count).otherwise(0)

    def _per_fold(self, df: DataFrame) -> DataFrame:
        fold_ids = F.sequence(F.lit(0), self._fold_count() - 1)
        return df.filter(self._fold_count() > 0).withColumn("fold", F.explode(fold_ids))
