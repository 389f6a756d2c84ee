"""Approximate summaries for very large inputs: sketches merged across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phasewise.functions.columns import finite

# Accuracy of percentile_approx: the rank error is at most n / accuracy.
DEFAULT_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DEFAULT_RSD = 0.01


# Moves a whole position past its boundary, and no other: far below 1 / n for
# groups small enough to be held exactly.
RANK_NUDGE = 1e-6


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One ``(*by, p, value)`` row per group and ``p`` from a quantile sketch.

    Each partition builds a bounded-size sketch that is merged before the
    final aggregate, so memory does not grow with the group.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    # The sketch takes the value at ceil(n * p), one place low where n * p is whole.
    asked = [min(1.0, p + RANK_NUDGE) for p in probs]
    x = F.col(value).cast("double")
    sk = df.where(finite(x)).groupBy(*by).agg(
        F.percentile_approx(x, asked, accuracy).alias("_v"), F.count(F.lit(1)).alias("_n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_v").alias("value"))
    return sk.where(F.col("_n") > 0).select(*by, F.inline(pairs))


def approx_distinct(item: str | Column, rsd: float = DEFAULT_RSD) -> Column:
    """Aggregate: distinct count of ``item`` from a HyperLogLog++ sketch."""
    return F.approx_count_distinct(item, rsd)
