"""Ordered interval checks per trace: gaps and overlaps, and busy periods.

Both need each phase's predecessor in ``(start, end)`` order within its
trace. A window partitioned by trace alone would put a whole trace in one
task, and one production trace can hold a large share of all phases. The
order is therefore cut into time *chunks* of ``chunk_micros`` (by start):

* inside a chunk, an ordinary window gives the predecessor or running value;
* per chunk, one summary row (last end, maximum end, ...) is computed, and a
  window over the chunk rows of a trace (one row per non-empty chunk) carries
  the value from all earlier chunks into the first rows of the next.

Tasks then hold one chunk of one trace at most, and the carried state is one
row per chunk. The chunk tables are joined back on ``(key, _chunk)`` with a
plain equi-join (keys are never null here), which keeps the rows in the
partitioning they already have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of an ordering chunk: ten minutes in microseconds.
DEFAULT_CHUNK_MICROS = 600_000_000


def with_chunks(df: DataFrame, key: str, start: str, chunk_micros: int = DEFAULT_CHUNK_MICROS) -> DataFrame:
    """Add ``_chunk`` and hash-partition by ``(key, _chunk)``.

    The later aggregates and windows on these keys reuse this partitioning.
    """
    c = df.withColumn("_chunk", F.floor(F.col(start) / F.lit(chunk_micros)).cast("long"))
    return c.where(F.col(key).isNotNull() & F.col("_chunk").isNotNull()).repartition(key, "_chunk")


def continuity_gaps(
    df: DataFrame,
    key: str = "trace_id",
    start: str = "start_us",
    end: str = "end_us",
    chunk_micros: int = DEFAULT_CHUNK_MICROS,
) -> DataFrame:
    """Gaps between consecutive intervals of each ``key``.

    Rows are ordered by ``(start, end)``; for each row after the first,
    ``gap = start - previous end``. One ``(key, prev_end, next_start, gap)``
    row per pair with a gap other than 0 (negative for an overlap).
    """
    c = df if "_chunk" in df.columns else with_chunks(df, key, start, chunk_micros)
    inner = Window.partitionBy(key, "_chunk").orderBy(start, end)
    rows = c.withColumn("_prev", F.lag(end).over(inner))
    # The chunk summary reads the window's column (which never changes the
    # maximum, as start and end order first), so Catalyst keeps the window and
    # the de-duplication under it and both branches share one shuffle.
    last = rows.groupBy(key, "_chunk").agg(F.max(F.struct(start, end, "_prev")).alias("_last"))
    carry = last.select(
        key, "_chunk", F.lag(F.col(f"_last.{end}")).over(Window.partitionBy(key).orderBy("_chunk")).alias("_carry")
    )
    joined = rows.join(carry, [key, "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.select(
        F.col(key), prev.alias("prev_end"), F.col(start).alias("next_start"), (F.col(start) - prev).alias("gap")
    )
    return out.where(F.col("prev_end").isNotNull() & (F.col("gap") != 0))


def merge_periods(
    df: DataFrame,
    key: str = "trace_id",
    start: str = "start_us",
    end: str = "end_us",
    chunk_micros: int = DEFAULT_CHUNK_MICROS,
) -> DataFrame:
    """Merge intervals that overlap or touch into periods, per ``key``.

    In ``(start, end)`` order a row opens a new period when its start is
    after the largest end of all earlier rows. One row per period: ``key``,
    ``period_start``, ``period_end``, ``phases`` (rows merged).
    """
    c = df if "_chunk" in df.columns else with_chunks(df, key, start, chunk_micros)
    by_trace = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key, "_chunk").orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    # A range frame takes in every row tied in (start, end): which of the tied
    # rows opened the period then does not matter, as they share its start.
    upto = Window.partitionBy(key, "_chunk").orderBy(start, end).rangeBetween(Window.unboundedPreceding, 0)

    # Largest end of the earlier rows of the chunk, and of every earlier chunk
    # (carried). Chunk summaries come from the windowed rows, so all branches
    # share one shuffle of the phases.
    ran = c.withColumn("_run", F.max(end).over(before))
    # greatest(end, _run) has the same maximum as end; reading _run keeps the
    # window (and the de-duplication under it) in this branch too.
    chunk_end = ran.groupBy(key, "_chunk").agg(F.max(F.greatest(F.col(end), F.col("_run"))).alias("_cmax"))
    carry_end = chunk_end.select(key, "_chunk", F.max("_cmax").over(by_trace).alias("_carry_end"))
    marked = (
        ran.join(carry_end, [key, "_chunk"])
        .withColumn("_seen", F.greatest(F.col("_run"), F.col("_carry_end")))
        .withColumn("_new", F.col("_seen").isNull() | (F.col(start) > F.col("_seen")))
    )
    # A row's period is the start of the last opening row at or before it.
    opened = F.when(F.col("_new"), F.col(start))
    chunk_open = marked.groupBy(key, "_chunk").agg(F.max(opened).alias("_copen"))
    carry_open = chunk_open.select(key, "_chunk", F.max("_copen").over(by_trace).alias("_carry_open"))
    periods = marked.join(carry_open, [key, "_chunk"]).withColumn(
        "_period", F.coalesce(F.max(opened).over(upto), F.col("_carry_open"))
    )
    return periods.groupBy(key, "_period").agg(
        F.min(start).alias("period_start"), F.max(end).alias("period_end"), F.count(F.lit(1)).alias("phases")
    ).drop("_period")


def with_previous(
    df: DataFrame,
    cols: list[str],
    key: str = "trace_id",
    start: str = "start_us",
    end: str = "end_us",
    chunk_micros: int = DEFAULT_CHUNK_MICROS,
) -> DataFrame:
    """Add ``_prev_<col>`` for each of ``cols``: the value on the previous row
    of the same ``key`` in ``(start, end, *cols)`` order (null on the first).

    Ordering on the columns themselves after start and end makes the order
    total up to exact repeats, so the result does not depend on partitioning.
    """
    c = df if "_chunk" in df.columns else with_chunks(df, key, start, chunk_micros)
    order = [start, end, *cols]
    inner = Window.partitionBy(key, "_chunk").orderBy(*order)
    rows = c.select("*", *[F.lag(x).over(inner).alias(f"_lag_{x}") for x in cols])
    # The last row of each chunk; reading a window column keeps the shared shuffle.
    last = rows.groupBy(key, "_chunk").agg(F.max(F.struct(*order, f"_lag_{cols[0]}")).alias("_last"))
    by_trace = Window.partitionBy(key).orderBy("_chunk")
    carry = last.select(key, "_chunk", *[F.lag(f"_last.{x}").over(by_trace).alias(f"_carry_{x}") for x in cols])
    first = F.row_number().over(inner) == 1
    out = rows.join(carry, [key, "_chunk"]).select(
        *rows.columns,
        *[F.when(first, F.col(f"_carry_{x}")).otherwise(F.col(f"_lag_{x}")).alias(f"_prev_{x}") for x in cols],
    )
    return out.drop(*[f"_lag_{x}" for x in cols])
