"""Analyses of the typed ``phases`` that look beyond single phases.

Which patterns occur together and after one another, how many jobs a cluster runs at
once, and how durations and idle time change over the days. The functions named
``*_of`` take DataFrames; the others read the tables of a data folder.

Starts and ends are whole microseconds since 1970-01-01 UTC; rows where one that is
needed is not a whole number are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phasewise.functions.columns import finite, is_none_list, micros
from phasewise.operators.approx import RANK_NUDGE
from phasewise.operators.concurrency import HOUR_MICROS, running_by_step
from phasewise.operators.filters import active_phases, patterned_phases, phases_containing
from phasewise.operators.itemsets import frequent_sets
from phasewise.session import fresh_dir
from phasewise.sources.tables import read_spread, read_table

DAY_MICROS = 24 * HOUR_MICROS
SEQUENCE_FIRST, SEQUENCE_THEN = ("1", "2"), ("3", "4")
SEQUENCE_MICROS = 600_000_000
RANGE_DAYS = 7
RANGE_PERCENTILES = (0.5, 0.95, 0.99)
# Size parameter of the duration sketches: a rank error of about 0.3%.
SKETCH_SIZE = 1000
# Splits whose errors differ by less than this share of the whole are equally good.
TIED = 1e-9


def _with_cluster(phases: DataFrame, traces: DataFrame) -> DataFrame:
    clusters = traces.select("trace_id", F.lower(F.trim("cluster")).alias("cluster"))
    return phases.join(clusters, "trace_id", "left")


def _day(start_us: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(start_us / DAY_MICROS).cast("int"))


# Patterns together and in sequence ----------------------------------------------


def frequent_pattern_sets_of(phases: DataFrame, least_percent: int = 1) -> DataFrame:
    """Every set of two or more patterns that at least ``least_percent`` of patterned phases hold."""
    found = frequent_sets(patterned_phases(phases), "patterns", least_percent).where(F.size("ids") > 1)
    return found.select(F.col("ids").alias("patterns"), F.col("rows").alias("phases"), (F.col("rows") / F.col("total") * 100).alias("pct"))


def frequent_pattern_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of patterns that occur together in at least 1% of patterned phases."""
    return frequent_pattern_sets_of(read_spread(spark, data_dir, "phases"))


def pattern_sequence_slots_of(
    phases: DataFrame, first: Sequence[str] = SEQUENCE_FIRST, then: Sequence[str] = SEQUENCE_THEN, within: int = SEQUENCE_MICROS
) -> DataFrame:
    """Phases holding the patterns ``first`` that a phase holding ``then`` follows within ``within`` microseconds.

    A follower is of the same trace, starts later than the phase does and not before
    it ends. The earliest is returned as ``next_start`` and ``next_end``.

    Time is cut into pieces as long as the limit, so a follower lies in the piece in
    which it is looked for or in the next. The first is found by a window over one
    piece of one trace, the second is the first start of the next piece.
    """
    if not first or not then:
        raise ValueError("a sequence needs at least one pattern on either side")
    timed = phases.withColumns({"start_us": micros("phase_start"), "end_us": micros("phase_end")})
    timed = timed.where("trace_id is not null and start_us is not null and end_us is not null")
    slot = ["trace_id", "start_us", "end_us"]
    sought = phases_containing(timed, first).select(*slot).distinct()
    sought = sought.withColumn("at", F.greatest(F.col("end_us"), F.col("start_us") + 1))
    followers = phases_containing(timed, then).groupBy("trace_id", F.col("start_us").alias("at")).agg(F.min("end_us").alias("until"))
    piece = F.floor(F.col("at") / within)
    follower = F.struct(F.col("at").alias("start"), F.col("until").alias("end"))
    followers = followers.select("trace_id", piece.alias("piece"), "at", follower.alias("follower"))

    rows = sought.withColumn("piece", piece).unionByName(followers, allowMissingColumns=True)
    onward = Window.partitionBy("trace_id", "piece").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn("next", F.min("follower").over(onward)).where("follower is null")
    later = followers.groupBy("trace_id", (F.col("piece") - 1).alias("piece")).agg(F.min("follower").alias("later"))
    found = rows.join(later, ["trace_id", "piece"], "left").withColumn("next", F.coalesce("next", "later"))
    return found.where(F.col("next.start") <= F.col("end_us") + within).select(
        "trace_id",
        F.col("start_us").alias("phase_start"),
        F.col("end_us").alias("phase_end"),
        F.col("next.start").alias("next_start"),
        F.col("next.end").alias("next_end"),
    )


def pattern_sequence_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases with patterns 1 and 2 that one with 3 and 4 follows within ten minutes."""
    return pattern_sequence_slots_of(read_spread(spark, data_dir, "phases"))


# Jobs at once ----------------------------------------------------------------------


def cluster_peak_jobs_of(phases: DataFrame, traces: DataFrame) -> DataFrame:
    """Per cluster and UTC day, the most jobs running at one instant and the time with any job running."""
    timed = active_phases(phases).select("trace_id", "jobs", micros("phase_start").alias("since"), micros("phase_end").alias("until"))
    timed = _with_cluster(timed.where("since is not null and until is not null"), traces)
    hours = running_by_step(timed, "cluster", "jobs", "since", "until")
    return hours.groupBy("cluster", _day(F.col("step") * HOUR_MICROS).alias("day")).agg(
        F.max("peak").alias("peak_jobs"), F.sum("busy").alias("busy_duration")
    )


def cluster_peak_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many jobs each cluster runs at once, day by day, across all its traces."""
    return cluster_peak_jobs_of(read_spread(spark, data_dir, "phases"), read_table(spark, data_dir, "traces"))


# Changes over time -----------------------------------------------------------------


def summarise_days(phases: DataFrame, traces: DataFrame, path: str) -> None:
    """Write one summary of non-idle durations per cluster and day to the table at ``path``.

    A summary holds the number of phases and a mergeable quantile sketch. Days are the
    table's partitions, and only those that ``phases`` touch are replaced: for phases
    that come late, pass all phases of their days. Running it again changes nothing.
    """
    timed = active_phases(phases).where(finite("duration")).withColumn("start_us", micros("phase_start")).where("start_us is not null")
    # Sketches are made per trace first, so few rows meet the clusters.
    per_trace = timed.groupBy("trace_id", _day(F.col("start_us")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("duration", SKETCH_SIZE).alias("sketch")
    )
    days = _with_cluster(per_trace, traces).groupBy("cluster", "day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def quantiles_for_ranges(summaries: DataFrame, days: int = RANGE_DAYS, probabilities: Sequence[float] = RANGE_PERCENTILES) -> DataFrame:
    """Per cluster, day of ``summaries`` and probability: count and percentile of the ``days`` that end with it.

    ``n`` is exact; the value's place in order is off by less than 1% of ``n``.
    """
    kept = summaries.select("cluster", "day").withColumnsRenamed({"cluster": "_cluster", "day": "_day"})
    reach = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = summaries.select("cluster", "n", "sketch", reach.alias("day"))
    spread = spread.join(kept, F.col("cluster").eqNullSafe(F.col("_cluster")) & (F.col("day") == F.col("_day")), "left_semi")
    merged = spread.groupBy("cluster", "day").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    value = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(min(p + RANK_NUDGE, 1.0)))
    each = F.array(*[F.struct(F.lit(float(p)).alias("p"), value(p).alias("value")) for p in probabilities])
    return merged.select("cluster", "day", "n", F.inline(each)).select("cluster", "day", "p", "n", "value")


def duration_quantiles_for_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration percentiles per cluster for the seven days up to each day, from stored daily summaries."""
    path = fresh_dir(spark, "duration-summaries")
    summarise_days(read_spread(spark, data_dir, "phases"), read_table(spark, data_dir, "traces"), path)
    schema = "cluster string, n bigint, sketch binary, day date"
    return quantiles_for_ranges(spark.read.schema(schema).parquet(path))


def idle_share_shifts_of(phases: DataFrame) -> DataFrame:
    """Per trace, the hour that best parts its idle share into two levels.

    Phases count in the hour of their start. The hour is the split with the least sum
    of squared differences from the means of both parts, the earliest of equally good
    ones; ``explained_pct`` is how much of the whole variation it takes away. Each
    trace has one row an hour by then, so a window holds its hours, not its phases.
    """
    timed = phases.where(finite("duration") & (F.col("duration") > 0)).withColumn("hour", F.floor(micros("phase_start") / HOUR_MICROS))
    idle = F.sum(F.when(is_none_list("jobs"), F.col("duration")).otherwise(0.0))
    hours = timed.where("hour is not null").groupBy("trace_id", "hour").agg((idle / F.sum("duration") * 100).alias("pct"))

    every = Window.partitionBy("trace_id")
    before = every.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # Differences from the trace's mean keep the sums of squares precise.
    hours = hours.withColumn("mean", F.avg("pct").over(every)).withColumn("x", F.col("pct") - F.col("mean"))
    both = hours.select(
        "trace_id", "hour", "mean",
        (F.max("pct").over(every) - F.min("pct").over(every)).alias("range"),
        F.count(F.lit(1)).over(every).alias("n"), F.sum("x").over(every).alias("s"), F.sum(F.col("x") * F.col("x")).over(every).alias("whole"),
        F.count(F.lit(1)).over(before).alias("n1"), F.sum("x").over(before).alias("s1"),
    ).where("range > 0 and n1 > 0")
    n2, s2 = F.col("n") - F.col("n1"), F.col("s") - F.col("s1")
    error = F.col("whole") - F.col("s1") * F.col("s1") / F.col("n1") - s2 * s2 / n2
    splits = both.withColumn("error", F.greatest(error, F.lit(0.0))).withColumn("least", F.min("error").over(every))
    best = splits.where(F.col("error") <= F.col("least") + F.col("whole") * TIED)
    split = F.struct("hour", (F.col("mean") + F.col("s1") / F.col("n1")).alias("before"), (F.col("mean") + s2 / n2).alias("after"), "error", "whole")
    best = best.groupBy("trace_id").agg(F.min(split).alias("best"))
    return best.select(
        "trace_id",
        F.timestamp_micros(F.col("best.hour") * HOUR_MICROS).alias("hour"),
        F.col("best.before").alias("before_pct"),
        F.col("best.after").alias("after_pct"),
        ((1 - F.col("best.error") / F.col("best.whole")) * 100).alias("explained_pct"),
    )


def idle_share_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour at which each trace's idle share changed most lastingly."""
    return idle_share_shifts_of(read_spread(spark, data_dir, "phases"))
