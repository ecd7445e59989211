"""Outlier detection by distance from the mean, measured in sample standard deviations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.windows import with_group_totals
from smeltery.runtime.scratch import materialize
from smeltery.runtime.session import create_small_dataframe
from smeltery.schemas import DOUBLE, INT, LONG, columns

Z_SCORE_THRESHOLD = 3

_CLIPPING_PASS_SCHEMA = columns(
    pass_no=INT,
    rows_in=LONG,
    lowest=INT,
    highest=INT,
    mean=DOUBLE,
    deviation=DOUBLE,
    rows_removed=LONG,
)


def with_z_score(df: DataFrame, col_name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add the ``z_score`` of ``col_name`` within each group, or null if all its values are equal."""
    aggregates = {
        "_mean": F.avg(col_name),
        "_deviation": F.stddev_samp(col_name),
        "_lowest": F.min(col_name),
        "_highest": F.max(col_name),
    }
    z_score = F.try_divide(F.col(col_name) - F.col("_mean"), F.col("_deviation"))
    # Floating-point error can give identical values a standard deviation just above zero.
    has_variance = F.col("_lowest") < F.col("_highest")
    scored = with_group_totals(df, keys, **aggregates).withColumn(
        "z_score", F.when(has_variance, z_score)
    )
    return scored.drop(*aggregates)


def z_score_outliers(
    df: DataFrame,
    col_name: str,
    keys: Sequence[str] = (),
    threshold: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Add the per-group ``z_score`` and keep the rows where its absolute value exceeds ``threshold``."""
    return with_z_score(df, col_name, keys).filter(F.abs("z_score") > threshold)


def sigma_clipping(
    df: DataFrame, col_name: str, threshold: int = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Iteratively remove outliers from a 32-bit integer column until none remain.

    Returns one row per pass with statistics on that pass's input. The table is scanned once;
    each pass only aggregates a materialized histogram of the distinct values.
    """
    histogram = materialize(
        df.select(F.col(col_name).alias("value")).dropna().groupBy("value").count()
    )
    passes = []
    input_stats = _Moments.of(histogram)
    while True:
        lower, upper = input_stats.inlier_range(threshold)
        converged = (lower, upper) == (input_stats.lowest, input_stats.highest)
        inlier_stats = (
            input_stats
            if converged
            else _Moments.of(histogram.filter(F.col("value").between(lower, upper)))
        )
        passes.append(
            {
                "pass_no": len(passes) + 1,
                "rows_in": input_stats.size,
                "lowest": input_stats.lowest,
                "highest": input_stats.highest,
                "mean": input_stats.mean,
                "deviation": input_stats.deviation,
                "rows_removed": input_stats.size - inlier_stats.size,
            }
        )
        if converged:
            return create_small_dataframe(
                df.sparkSession, passes, _CLIPPING_PASS_SCHEMA
            )
        input_stats = inlier_stats


@dataclass(frozen=True)
class _Moments:
    """Summary statistics held as exact integers, so floating-point error never clips a boundary value."""

    size: int
    total: int
    squares: int
    lowest: int | None
    highest: int | None

    @classmethod
    def of(cls, histogram: DataFrame) -> "_Moments":
        value = F.col("value")
        count = F.col("count").cast("decimal(19, 0)")
        *sums, min_value, max_value = histogram.agg(
            F.sum(count),
            F.sum(count * value),
            F.sum(count * value * value),
            F.min(value),
            F.max(value),
        ).first()
        return cls(*(int(total or 0) for total in sums), min_value, max_value)

    @property
    def mean(self) -> float | None:
        return self.total / self.size if self.size else None

    @property
    def deviation(self) -> float | None:
        return (
            math.sqrt(self._spread / (self.size * (self.size - 1)))
            if self.size > 1
            else None
        )

    @property
    def _spread(self) -> int:
        return self.size * self.squares - self.total**2

    def inlier_range(self, threshold: int) -> tuple[int | None, int | None]:
        """Return the inclusive value range, clamped to ``threshold`` standard deviations from the mean."""
        if self.size < 2:
            return self.lowest, self.highest
        # Maximum distance from the mean, scaled by the value count to keep the arithmetic in integers.
        scaled_margin = math.isqrt(
            threshold**2 * self.size * self._spread // (self.size - 1)
        )
        lower = -((scaled_margin - self.total) // self.size)
        upper = (self.total + scaled_margin) // self.size
        return max(lower, self.lowest), min(upper, self.highest)
