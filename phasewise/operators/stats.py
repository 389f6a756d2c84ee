"""Distributions: summaries, exact quantiles and equal-width histograms.

All functions take an optional ``by`` list of grouping columns and build one
lazy plan for every group at once. Null, NaN and infinite values are skipped,
and empty input (or an empty group) gives no rows.

Exact quantiles
---------------
The quantile for ``p`` is the value at 0-based position ``floor(n * p)`` of the
group's values sorted ascending, with no interpolation (the median of 1, 2, 3,
4 is 3); ``p = 1`` gives the maximum. Spark's ``percentile`` family disagrees
with this rule, and it buffers every distinct value of a group in one task, so
the selection is composed instead, in three passes that each aggregate before
they shuffle:

1. Count values per group and *coarse* bucket. Coarse buckets are a monotone
   function of the value on a log scale (:data:`COARSE_STEPS_PER_OCTAVE` steps
   per power of two, mirrored for negatives), so heavy-tailed data still
   spreads over many buckets. A running count per group (one row per occupied
   bucket) finds the bucket holding rank ``floor(n * p)`` and the rank inside
   it.
2. Only rows of those target buckets are kept; they are spread over
   :data:`FINE_BUCKETS` equal-width buckets between the bucket's own minimum
   and maximum, and the same running count finds the target fine bucket.
3. Rows of the target fine bucket are counted per distinct value, and the
   running count picks the value.

Each window sees at most one group's occupied buckets or one fine bucket's
distinct values, never a whole group, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phasewise.functions.columns import finite
from phasewise.session import fresh_dir

# Log-scale resolution of the first selection pass: steps per power of two.
COARSE_STEPS_PER_OCTAVE = 64
# Equal-width buckets inside one coarse bucket in the second pass.
FINE_BUCKETS = 4096
# The three quartiles and their output column names.
QUARTILES = ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))

STATS_COLUMNS = ["n", "mean", "min", "max", "q1", "median", "q3"]


def _cols(by: Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def measure(df: DataFrame, value: str | Column, by: Sequence[str] = (), out: str = "value") -> DataFrame:
    """``(*by, out)``: the measured column (duration or a stored count) as a double."""
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    return df.select(*_cols(by), x.alias(out))


def _values(df: DataFrame, value: str | Column, by: Sequence[str], materialize: bool = False) -> DataFrame:
    vals = measure(df, value, by, "_x").where(finite("_x"))
    if materialize:
        # The selection reads the values three times; write them once (group
        # keys and one double per row) as a Parquet table in the shared
        # checkpoint folder so the passes scan that instead of recomputing the
        # input, and the lineage is cut.
        spark = df.sparkSession
        path = fresh_dir(spark, "values")
        vals.write.parquet(path)
        vals = spark.read.parquet(path)
    return vals


def _coarse_bucket(x: Column) -> Column:
    # Monotone non-decreasing in x: negatives < 0 < positives, log scale by magnitude.
    mag = (F.floor(F.log2(F.abs(x)) * COARSE_STEPS_PER_OCTAVE) + F.lit(100000)).cast("long")
    return F.when(x > 0, mag).when(x < 0, -mag).otherwise(F.lit(0).cast("long"))


def _fine_bucket(x: Column, lo: Column, hi: Column) -> Column:
    pos = F.floor((x - lo) / (hi - lo) * FINE_BUCKETS).cast("int")
    return F.when(hi > lo, F.least(pos, F.lit(FINE_BUCKETS - 1))).otherwise(F.lit(0))


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", small_right: bool = False
) -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other.

    The right side's key columns are dropped from the result. ``small_right``
    broadcasts the right side; pass it only for sides of a proven small size.
    """
    keys = list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    if small_right:
        renamed = F.broadcast(renamed)
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys]
    out = left.join(renamed, on=cond, how=how)
    return out.drop(*[f"_rk_{k}" for k in keys])


def _pick_rank(rows: DataFrame, part: Sequence[str], order: str, count: str, rank: str) -> DataFrame:
    """Keep, per partition, the row whose running count covers 0-based ``rank``.

    Adds ``_off``: the rank's offset inside the kept row.
    """
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum(count).over(w)
    before = F.col("_cum") - F.col(count)
    return (
        rows.withColumn("_cum", cum)
        .where((before <= F.col(rank)) & (F.col(rank) < F.col("_cum")))
        .withColumn("_off", F.col(rank) - before)
        .drop("_cum")
    )


def _coarse_counts(vals: DataFrame, by: Sequence[str]) -> DataFrame:
    return vals.groupBy(*by, _coarse_bucket(F.col("_x")).alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi"),
        F.sum("_x").alias("_s"),
    )


def _select_quantiles(vals: DataFrame, coarse: DataFrame, probs: Sequence[float], by: list[str]) -> DataFrame:
    # Pass 1: the coarse bucket and in-bucket rank for every (group, p). The
    # group size and the running count share one window partitioning; the
    # probabilities fan out after it.
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    group = Window.partitionBy(*by)
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k = F.least(F.floor(F.col("_n") * F.col("_p")).cast("long"), F.col("_n") - 1)
    before = F.col("_cum") - F.col("_c")
    target1 = (
        coarse.withColumn("_n", F.sum("_c").over(group))
        .withColumn("_cum", F.sum("_c").over(running))
        .withColumn("_p", F.explode(probs_col))
        .withColumn("_k", k)
        .where((before <= F.col("_k")) & (F.col("_k") < F.col("_cum")))
        .select(*by, "_p", "_b", "_lo", "_hi", (F.col("_k") - before).alias("_r1"))
    )
    # The target table has at most (groups x probabilities) rows; with no
    # grouping that is a handful of rows and it is broadcast.
    small = not by
    with_b = vals.withColumn("_b", _coarse_bucket(F.col("_x")))

    # Pass 2: equal-width fine buckets inside each target coarse bucket.
    in1 = join_on_keys(with_b, target1, [*by, "_b"], small_right=small).withColumn(
        "_f", _fine_bucket(F.col("_x"), F.col("_lo"), F.col("_hi"))
    )
    fine = in1.groupBy(*by, "_p", "_b", "_lo", "_hi", "_r1", "_f").agg(F.count(F.lit(1)).alias("_c"))
    target2 = _pick_rank(fine, [*by, "_p"], "_f", "_c", "_r1").select(
        *by, "_p", "_b", "_lo", "_hi", "_f", F.col("_off").alias("_r2")
    )

    # Pass 3: distinct values inside each target fine bucket.
    in2 = (
        join_on_keys(with_b, target2, [*by, "_b"], small_right=small)
        .where(_fine_bucket(F.col("_x"), F.col("_lo"), F.col("_hi")) == F.col("_f"))
    )
    exact = in2.groupBy(*by, "_p", "_r2", "_x").agg(F.count(F.lit(1)).alias("_c"))
    picked = _pick_rank(exact, [*by, "_p"], "_x", "_c", "_r2")
    return picked.select(*by, F.col("_p").alias("p"), F.col("_x").alias("value"))


def quantiles(
    df: DataFrame, value: str | Column, probs: Sequence[float], by: Sequence[str] = (), materialize: bool = False
) -> DataFrame:
    """Exact order statistics: one ``(*by, p, value)`` row per group and ``p``.

    ``value`` is the element at 0-based position ``floor(n * p)`` of the
    group's finite values sorted ascending (``p = 1`` gives the maximum).
    With ``materialize`` the values are first written once to a table in the
    checkpoint folder (one job), so the three passes do not recompute ``df``.
    """
    by = _cols(by)
    vals = _values(df, value, by, materialize)
    return _select_quantiles(vals, _coarse_counts(vals, by), probs, by)


def summary(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, min and max of the finite values per group."""
    by = _cols(by)
    return (
        _values(df, value, by)
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("_x").alias("mean"),
            F.min("_x").alias("min"),
            F.max("_x").alias("max"),
        )
        .where(F.col("n") > 0)
    )


def distribution(
    df: DataFrame,
    value: str | Column,
    by: Sequence[str] = (),
    quantile_columns: Sequence[tuple[float, str]] = QUARTILES,
    materialize: bool = False,
) -> DataFrame:
    """Count, mean, extremes and exact quantiles per group, one row per group.

    Columns: ``*by, n, mean, min, max`` and one column per quantile (by
    default ``q1, median, q3``). The summary reuses the first selection pass,
    so the values are aggregated once for both. ``materialize`` is as in
    :func:`quantiles`.
    """
    by = _cols(by)
    vals = _values(df, value, by, materialize)
    coarse = _coarse_counts(vals, by)
    summ = coarse.groupBy(*by).agg(
        F.sum("_c").alias("n"),
        (F.sum("_s") / F.sum("_c")).alias("mean"),
        F.min("_lo").alias("min"),
        F.max("_hi").alias("max"),
    )
    q = _select_quantiles(vals, coarse, [p for p, _ in quantile_columns], by)
    # Summary and quantiles meet through a union and a grouped pick, not a join,
    # so the global (ungrouped) case needs no cross product.
    names = [name for _, name in quantile_columns]
    left = summ.select(*by, "n", "mean", "min", "max", *[F.lit(None).cast("double").alias(c) for c in names])
    right = q.select(
        *by,
        F.lit(None).cast("long").alias("n"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "min", "max")],
        *[F.when(F.col("p") == F.lit(float(p)), F.col("value")).alias(name) for p, name in quantile_columns],
    )
    both = left.unionByName(right)
    picks = [F.max(c).alias(c) for c in ("n", "mean", "min", "max", *names)]
    # Without groups the aggregate has one row even for empty input; drop it.
    return both.groupBy(*by).agg(*picks).where(F.col("n") > 0)


def histogram(
    df: DataFrame, value: str | Column, buckets: int = 5, by: Sequence[str] = (), materialize: bool = False
) -> DataFrame:
    """Equal-width buckets from each group's min to max, with counts.

    One ``(*by, bucket, lower, upper, n)`` row per bucket, empty buckets
    included. With ``lo < hi``, bucket ``i`` spans ``lo + i*(hi-lo)/k`` to
    ``lo + (i+1)*(hi-lo)/k`` (exactly ``hi`` for the last) and value ``x`` goes
    to ``min(floor((x-lo)/(hi-lo)*k), k-1)``, so inner edges go up. With
    ``lo == hi`` there is one bucket ``[lo, lo]`` holding every value.
    ``materialize`` is as in :func:`quantiles` (the values are read twice).
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    by = _cols(by)
    k = buckets
    vals = _values(df, value, by, materialize)
    bounds = vals.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")).where(F.col("_lo").isNotNull())
    if by:
        placed = join_on_keys(vals, bounds, by)
        lo, hi = F.col("_lo"), F.col("_hi")
    else:
        # One global row: read the bounds as scalar subqueries, no join.
        placed = vals
        lo, hi = bounds.select("_lo").scalar(), bounds.select("_hi").scalar()
    pos = F.floor((F.col("_x") - lo) / (hi - lo) * k).cast("int")
    bucket = F.when(hi > lo, F.least(pos, F.lit(k - 1))).otherwise(F.lit(0))
    counts = placed.groupBy(*by, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("_n"))

    grid = bounds.select(
        *by,
        "_lo",
        "_hi",
        F.explode(
            F.when(F.col("_hi") > F.col("_lo"), F.sequence(F.lit(0), F.lit(k - 1))).otherwise(F.array(F.lit(0)))
        ).alias("bucket"),
    )
    i = F.col("bucket")
    glo, ghi = F.col("_lo"), F.col("_hi")
    lower = F.when(ghi > glo, glo + (i * (ghi - glo)) / k).otherwise(glo)
    upper = F.when((ghi > glo) & (i < k - 1), glo + ((i + 1) * (ghi - glo)) / k).otherwise(ghi)
    out = join_on_keys(grid, counts, [*by, "bucket"], how="left")
    return out.select(
        *by,
        F.col("bucket").cast("int").alias("bucket"),
        lower.cast("double").alias("lower"),
        upper.cast("double").alias("upper"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"),
    )
