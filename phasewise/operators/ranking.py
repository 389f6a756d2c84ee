"""Totals, shares of a total and top-k rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasewise.operators.stats import join_on_keys


def _cols(by: Sequence[str] | str) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def total(
    df: DataFrame, value: str = "duration", by: Sequence[str] = (), out: str = "total_duration"
) -> DataFrame:
    """Sum of ``value`` per group; with no groups, one row that is 0.0 when empty.

    Aggregation is partial before the shuffle, so a hot key costs one
    partial sum per partition.
    """
    by = _cols(by)
    s = F.sum(F.col(value).cast("double"))
    if not by:
        return df.agg(F.coalesce(s, F.lit(0.0)).alias(out))
    return df.groupBy(*by).agg(s.alias(out))


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100``; null when ``whole`` is 0 (no division error)."""
    return F.try_divide(part, whole) * F.lit(100.0)


def share_of_total(
    totals: DataFrame, total_col: str = "total_duration", within: Sequence[str] = (), out: str = "pct"
) -> DataFrame:
    """Add ``out`` = each row's ``total_col`` as a percentage of the sum over rows.

    The denominator is the sum of the keyed totals, within each ``within``
    group, which equals the sum over all contributing rows. With no ``within``
    groups it is a scalar subquery over the already aggregated totals, so no
    join is planned; otherwise the per-group sums (one row per group) are
    joined back on the group keys.
    """
    within = _cols(within)
    if not within:
        grand = totals.agg(F.sum(total_col)).scalar()
        return totals.withColumn(out, percent(F.col(total_col), grand))
    grand = totals.groupBy(*within).agg(F.sum(total_col).alias("_grand"))
    return join_on_keys(totals, grand, within).withColumn(out, percent(F.col(total_col), F.col("_grand"))).drop(
        "_grand"
    )


def top_k(
    df: DataFrame,
    score: str,
    key: str,
    k: int = 10,
    by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``score``, largest first, per ``by`` group.

    Ties are broken by ``key`` ascending and each tied row takes a place.
    Ranks start at 1. Without groups the plan is a bounded top-k
    (``TakeOrderedAndProject``); with groups Spark limits each group before
    the shuffle.
    """
    by = _cols(by)
    order = [F.col(score).desc_nulls_last(), F.col(key).asc_nulls_last()]
    if not by:
        top = df.orderBy(*order).limit(k)
        # At most k rows reach this window.
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_k_distinct(df: DataFrame, score: str, key: str, k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The ``k`` largest distinct scores, each with its smallest key.

    Rows with equal scores collapse to the one with the smallest ``key``; the
    survivors are ranked as in :func:`top_k`.
    """
    others = [c for c in df.columns if c not in (score, key)]
    best = df.groupBy(score).agg(F.min(F.struct(key, *others)).alias("_best"))
    flat = best.select(score, *[F.col(f"_best.{c}").alias(c) for c in (key, *others)])
    return top_k(flat, score, key, k, rank_col=rank_col)
