"""Text reports: rendering typed result rows as report lines and writing them.

Every renderer returns a DataFrame with ``_order`` (a struct of sort keys)
and ``line``. Numbers print as Java and Spark print doubles (``1.2345678E7``,
``0.5``); a missing percentage prints as ``NaN``. Labels are in French.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels of the six statistics lines, in print order.
STAT_LABELS = (
    ("mean", "moyenne"),
    ("min", "min"),
    ("max", "max"),
    ("q1", "premier quartile"),
    ("median", "mediane"),
    ("q3", "troisième quartile"),
)
# Fixed report texts.
PATTERN_HEADER = "Motif numero "
INTERVAL_PREFIX = "Intervalle : "
IDLE_TOTAL_PREFIX = "Duree total des phases idle : "
PERCENT_PREFIX = "Pourcentage du pattern "
TIME_SLOT_PREFIX = "Plage horaire : "


def num(c: Column | str) -> Column:
    """A number as text; null doubles print as ``NaN``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("NaN"))


def _lines(df: DataFrame, order: list[Column], line: Column) -> DataFrame:
    keys = [c.alias(f"k{i}") for i, c in enumerate(order)]
    return df.select(F.struct(*keys).alias("_order"), line.alias("line"))


def render_stats(stats: DataFrame, first_quartile_label: str = "premier quartile ") -> DataFrame:
    """Six ``(<label> ,<value>)`` lines from a one-row distribution.

    ``first_quartile_label`` replaces ``premier quartile `` (one report
    writes ``premier quartile :``).
    """
    items = []
    for i, (col, label) in enumerate(STAT_LABELS):
        text = first_quartile_label if col == "q1" else label + " "
        items.append(F.struct(F.lit(i).alias("i"), F.lit(text).alias("label"), num(col).alias("v")))
    rows = stats.select(F.explode(F.array(*items)).alias("s"))
    return _lines(rows, [F.col("s.i")], F.concat(F.lit("("), F.col("s.label"), F.lit(","), F.col("s.v"), F.lit(")")))


def render_intervals(hist: DataFrame) -> DataFrame:
    """``Intervalle : <lower> - <upper> : <n>`` per bucket."""
    line = F.concat(F.lit(INTERVAL_PREFIX), num("lower"), F.lit(" - "), num("upper"), F.lit(" : "), num("n"))
    return _lines(hist, [F.col("bucket")], line)


def render_pairs(df: DataFrame, first: str, second: str, order: list[Column]) -> DataFrame:
    """``(<first>,<second>)`` per row."""
    return _lines(df, order, F.concat(F.lit("("), num(first), F.lit(","), num(second), F.lit(")")))


def render_bucket_pairs(hist: DataFrame) -> DataFrame:
    """``(<lower>,<n>)`` per bucket."""
    return render_pairs(hist, "lower", "n", [F.col("bucket")])


def render_pattern_stats(stats: DataFrame) -> DataFrame:
    """Per pattern: ``Motif numero <id> :`` then six ``<label> <value>`` lines."""
    items = [F.struct(F.lit(0).alias("i"), F.concat(F.lit(PATTERN_HEADER), num("pattern"), F.lit(" :")).alias("t"))]
    for i, (col, label) in enumerate(STAT_LABELS, start=1):
        items.append(F.struct(F.lit(i).alias("i"), F.concat(F.lit(label + " "), num(col)).alias("t")))
    rows = stats.select("pattern", F.explode(F.array(*items)).alias("s"))
    return _lines(rows, [F.col("pattern"), F.col("s.i")], F.col("s.t"))


def render_pattern_histogram(hist: DataFrame) -> DataFrame:
    """Per pattern: ``Motif numero <id> :`` then ``<lower> : <n>`` per bucket."""
    heads = hist.select("pattern").distinct()
    head_lines = _lines(
        heads, [F.col("pattern"), F.lit(-1)], F.concat(F.lit(PATTERN_HEADER), num("pattern"), F.lit(" :"))
    )
    body = _lines(hist, [F.col("pattern"), F.col("bucket")], F.concat(num("lower"), F.lit(" : "), num("n")))
    return head_lines.unionByName(body)


def render_idle_total(df: DataFrame) -> DataFrame:
    """``Duree total des phases idle : <total>``."""
    return _lines(df, [F.lit(0)], F.concat(F.lit(IDLE_TOTAL_PREFIX), num("total_duration")))


def render_percentages(df: DataFrame, order: list[Column]) -> DataFrame:
    """``Pourcentage du pattern <id> : <pct>`` per row."""
    return _lines(df, order, F.concat(F.lit(PERCENT_PREFIX), F.col("pattern"), F.lit(" : "), num("pct")))


def render_time_slots(df: DataFrame) -> DataFrame:
    """``Plage horaire : <start> - <end>`` per phase, as written in the trace."""
    return _lines(df, [F.lit(0)], F.concat(F.lit(TIME_SLOT_PREFIX), F.col("phase_start"), F.lit(" - "), F.col("phase_end")))


def write_report(lines: DataFrame, path: str, single_file: bool = True) -> None:
    """Write report lines as a text folder; fail if ``path`` already exists.

    ``single_file`` writes one part in ``_order`` order; use it only for
    reports of bounded size (statistics, buckets, rankings, per-pattern
    blocks). Unbounded reports are written by every task in parallel.
    """
    out = lines
    if single_file:
        out = out.coalesce(1).sortWithinPartitions("_order")
    out.select("line").write.mode("errorifexists").text(path)
