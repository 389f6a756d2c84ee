"""Analyses of the typed ``phases`` table (and ``traces`` / ``pattern_searches``).

Each ``<analysis>(spark, data_dir)`` reads the tables of ``data_dir``; the
DataFrame-level work is in the ``*_of`` functions, which take the phases (and
other inputs) as DataFrames.

Common rules: every row counts, repeated rows included. Where durations are
summed or ranked, null, NaN and infinite durations are skipped. A null stored
count fails every count test. Lists are compared as exact strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.functions.columns import finite, is_none_list, micros
from phasewise.operators.approx import RANK_NUDGE, approx_distinct, approx_quantiles
from phasewise.operators.explode import explode_jobs, explode_patterns
from phasewise.operators.filters import active_phases, any_pattern_phases, patterned_phases, usable_durations
from phasewise.operators.intervals import DEFAULT_CHUNK_MICROS, continuity_gaps, merge_periods, with_chunks, with_previous
from phasewise.operators.ranking import share_of_total, top_k, total
from phasewise.operators.search import match_searches
from phasewise.operators.stats import distribution, histogram, quantiles
from phasewise.plans import analyses as A
from phasewise.sources.tables import in_tasks, read_spread, read_table

PHASE_COLUMNS = ["trace_id", "phase_start", "phase_end", "duration", "patterns", "npatterns", "jobs", "njobs"]
TRACE_PERCENTILES = (0.01, 0.05, 0.5, 0.95, 0.99)
APPROX_PERCENTILES = (0.5, 0.95, 0.99)


def phases_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``phases`` table of ``data_dir``."""
    return read_spread(spark, data_dir, "phases")


def _usable(df: DataFrame) -> DataFrame:
    return usable_durations(df)


def _sum_finite(c: str = "duration", where: Column | None = None) -> Column:
    ok = finite(c) if where is None else (finite(c) & where)
    return F.coalesce(F.sum(F.when(ok, F.col(c))), F.lit(0.0))


# Distinct jobs ---------------------------------------------------------------


def _trace_jobs(phases: DataFrame) -> DataFrame:
    return active_phases(phases).select("trace_id", F.explode_outer("jobs").alias("job"))


def distinct_jobs_by_trace_of(phases: DataFrame) -> DataFrame:
    """Exact number of distinct job ids per trace over its non-idle phases.

    Planned as an aggregate on ``(trace, job)`` followed by a count per
    trace, both with partial aggregation, so a hot trace is spread by job.
    """
    return _trace_jobs(phases).groupBy("trace_id").agg(F.count_distinct("job").alias("jobs"))


def distinct_jobs_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct jobs seen in each trace's non-idle phases."""
    return distinct_jobs_by_trace_of(phases_of(spark, data_dir))


def approx_distinct_jobs_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct jobs per trace from a HyperLogLog++ sketch (1% standard error)."""
    jobs = _trace_jobs(phases_of(spark, data_dir))
    return jobs.groupBy("trace_id").agg(approx_distinct("job").alias("approx_jobs"))


# Approximate quantiles -------------------------------------------------------


def approx_active_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of non-idle duration from a quantile sketch; ``n`` is exact."""
    active = _usable(active_phases(phases_of(spark, data_dir)))
    asked = [p + RANK_NUDGE for p in (0.25, 0.5, 0.75)]
    out = active.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("duration", asked, 10000).alias("_q"))
    return out.where(F.col("n") > 0).select(
        "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def approx_duration_quantiles_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, sketch percentiles 50, 95 and 99 of non-idle duration."""
    active = active_phases(phases_of(spark, data_dir))
    return approx_quantiles(active, "duration", APPROX_PERCENTILES, by=["trace_id"])


# Exact per-trace distributions -----------------------------------------------


def duration_quantiles_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, exact duration percentiles 1, 5, 50, 95 and 99 of non-idle phases."""
    active = active_phases(phases_of(spark, data_dir))
    return quantiles(active, "duration", TRACE_PERCENTILES, by=["trace_id"])


def duration_distribution_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, count, mean, extremes and exact quartiles of non-idle duration."""
    return distribution(active_phases(phases_of(spark, data_dir)), "duration", by=["trace_id"])


def duration_histogram_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, ten equal-width non-idle duration buckets with the trace's own edges."""
    return histogram(active_phases(phases_of(spark, data_dir)), "duration", 10, by=["trace_id"])


def pattern_count_histogram_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, five equal-width buckets of the stored pattern count of non-idle phases."""
    active = active_phases(phases_of(spark, data_dir)).where(F.col("npatterns").isNotNull())
    return histogram(active, "npatterns", 5, by=["trace_id"])


def job_total_stats_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, the distribution of its jobs' total time in patterned phases."""
    totals = A.job_totals(_usable(phases_of(spark, data_dir)), by=["trace_id"])
    return distribution(totals, "total_duration", by=["trace_id"])


# Rankings and shares -----------------------------------------------------------


def top_jobs_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, the ten jobs with the largest total time in its patterned phases."""
    totals = A.job_totals(_usable(phases_of(spark, data_dir)), by=["trace_id"])
    ranked = top_k(totals, "total_duration", "job", 10, by=["trace_id"])
    return ranked.select("trace_id", "rank", "job", "total_duration")


def approx_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest jobs over all traces.

    Totals are exact: the plan is one partially aggregated shuffle of
    ``(job, partial sum)`` and a bounded top-k, which a sketch would not make
    meaningfully cheaper, and exact totals meet any error bound.
    """
    return A.top_jobs(_usable(phases_of(spark, data_dir)))


def top_patterns_keep_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest pattern shares of patterned time, ties each taking a place."""
    return A.top_patterns_keep_ties(_usable(phases_of(spark, data_dir)))


def pattern_share_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, each pattern's share of that trace's patterned time."""
    members = explode_patterns(any_pattern_phases(_usable(phases_of(spark, data_dir))), keep=("trace_id", "duration"))
    return share_of_total(total(members, by=["trace_id", "pattern"]), within=["trace_id"])


def single_pattern_share_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, each pattern's share of the time of its single-pattern phases."""
    single = _usable(phases_of(spark, data_dir)).where(F.col("npatterns") == 1)
    members = single.select("trace_id", F.array_join("patterns", ",").alias("pattern"), "duration")
    return share_of_total(total(members, by=["trace_id", "pattern"]), within=["trace_id"])


def job_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's share of job-attributed time across non-idle phases."""
    members = explode_jobs(active_phases(_usable(phases_of(spark, data_dir))))
    return share_of_total(total(members, by=["job"]))


# Idle time -------------------------------------------------------------------


def idle_time_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total idle time per trace; 0.0 for traces without idle phases."""
    phases = phases_of(spark, data_dir)
    return phases.groupBy("trace_id").agg(_sum_finite(where=is_none_list("jobs")).alias("idle_duration"))


def _idle_parts(phases: DataFrame, by: Sequence[str]) -> DataFrame:
    return phases.groupBy(*by).agg(
        _sum_finite().alias("total_duration"), _sum_finite(where=is_none_list("jobs")).alias("idle_duration")
    )


def _with_idle_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("idle_pct", F.try_divide(F.col("idle_duration"), F.col("total_duration")) * F.lit(100.0))


def idle_share_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, the idle part of all phase time, in percent."""
    return _with_idle_pct(_idle_parts(phases_of(spark, data_dir), ["trace_id"]))


def _cluster_of_traces(traces: DataFrame) -> DataFrame:
    return traces.select("trace_id", F.lower(F.trim("cluster")).alias("cluster"))


def _by_cluster(per_trace: DataFrame, traces: DataFrame) -> DataFrame:
    # Phases are aggregated per trace first, so the join sees one row per trace.
    return per_trace.join(_cluster_of_traces(traces), "trace_id", "left")


def idle_share_by_cluster_of(phases: DataFrame, traces: DataFrame) -> DataFrame:
    """Per normalised cluster name, the idle part of all phase time."""
    per_trace = _idle_parts(phases, ["trace_id"])
    per_cluster = _by_cluster(per_trace, traces).groupBy("cluster").agg(
        F.sum("total_duration").alias("total_duration"), F.sum("idle_duration").alias("idle_duration")
    )
    return _with_idle_pct(per_cluster)


def idle_share_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster (trimmed, lower case), the idle part of all phase time."""
    return idle_share_by_cluster_of(phases_of(spark, data_dir), read_table(spark, data_dir, "traces"))


def duration_summary_by_cluster_of(phases: DataFrame, traces: DataFrame) -> DataFrame:
    """Per normalised cluster name: count, mean, min and max of phase duration."""
    per_trace = _usable(phases).groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("duration").alias("_s"),
        F.min("duration").alias("_lo"), F.max("duration").alias("_hi"),
    )
    per_cluster = _by_cluster(per_trace, traces).groupBy("cluster").agg(
        F.sum("_n").alias("n"), F.sum("_s").alias("_s"), F.min("_lo").alias("min"), F.max("_hi").alias("max")
    )
    return per_cluster.select("cluster", "n", (F.col("_s") / F.col("n")).alias("mean"), "min", "max")


def duration_summary_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster, count, mean and extremes of phase duration, idle phases included."""
    return duration_summary_by_cluster_of(phases_of(spark, data_dir), read_table(spark, data_dir, "traces"))


JOB_COUNT_BUCKETS = 5


def job_concurrency_histogram_of(phases: DataFrame, traces: DataFrame) -> DataFrame:
    """Per cluster, non-idle time by stored job count, in equal-width buckets.

    Each phase weighs as much as it lasted. Time is summed per trace and job count
    first, so everything after the first shuffle works on few rows.
    """
    timed = active_phases(_usable(phases)).where("duration > 0 and njobs is not null")
    per_trace = timed.groupBy("trace_id", F.col("njobs").cast("double").alias("x")).agg(F.sum("duration").alias("t"))
    counts = _by_cluster(per_trace, traces).groupBy("cluster", "x").agg(F.sum("t").alias("t"))
    edges = counts.groupBy("cluster").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("t").alias("total"))
    n, width = F.lit(JOB_COUNT_BUCKETS), F.col("hi") - F.col("lo")
    last = F.when(width > 0, n - 1).otherwise(0)
    place = F.least(F.floor(F.try_divide(F.col("x") - F.col("lo"), width) * n), n - 1).cast("int")
    same = F.col("cluster").eqNullSafe(F.col("_cluster"))
    placed = counts.join(edges.withColumnRenamed("cluster", "_cluster"), same)
    placed = placed.groupBy("cluster", F.coalesce(place, F.lit(0)).alias("bucket")).agg(F.sum("t").alias("t"))
    placed = placed.withColumnsRenamed({"cluster": "_cluster", "bucket": "_bucket"})
    buckets = edges.withColumn("bucket", F.explode(F.sequence(F.lit(0), last)))
    found = buckets.join(placed, same & (F.col("bucket") == F.col("_bucket")), "left")
    time = F.coalesce("t", F.lit(0.0))
    upper = F.when(F.col("bucket") == last, F.col("hi")).otherwise(F.col("lo") + (F.col("bucket") + 1) * width / n)
    return found.select(
        "cluster",
        "bucket",
        (F.col("lo") + F.col("bucket") * width / n).alias("lower"),
        upper.alias("upper"),
        time.alias("total_duration"),
        (time / F.col("total") * 100).alias("pct"),
    )


def job_concurrency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster, how its non-idle time spreads over the number of jobs at once."""
    return job_concurrency_histogram_of(phases_of(spark, data_dir), read_table(spark, data_dir, "traces"))


# Membership rows and co-occurrence -------------------------------------------


def job_phase_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per job listed in each non-idle phase, with the phase's full duration."""
    keep = ("trace_id", "phase_start", "phase_end", "duration")
    return explode_jobs(active_phases(phases_of(spark, data_dir)), keep=keep)


def pattern_phase_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pattern listed in each patterned phase, with the phase's full duration."""
    keep = ("trace_id", "phase_start", "phase_end", "duration")
    return explode_patterns(patterned_phases(phases_of(spark, data_dir)), keep=keep)


def job_pattern_time_of(phases: DataFrame) -> DataFrame:
    """Total time and pair count per ``(job, pattern)`` listed in the same phase.

    Lists are used as stored (an id listed twice pairs twice). Rows are first
    unnested by job and pre-aggregated per ``(job, pattern list)`` (partially,
    before any shuffle); the job-pattern pairs are then made once per distinct
    list rather than once per phase.
    """
    both = active_phases(patterned_phases(_usable(phases)))
    per_list = (
        both.select(F.explode("jobs").alias("job"), F.array_sort("patterns").alias("_ps"), "duration")
        .groupBy("job", "_ps")
        .agg(F.sum("duration").alias("_d"), F.count(F.lit(1)).alias("_n"))
    )
    pairs = per_list.select("job", F.explode("_ps").alias("pattern"), "_d", "_n")
    return pairs.groupBy("job", "pattern").agg(F.sum("_d").alias("total_duration"), F.sum("_n").alias("phases"))


def job_pattern_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total time each job spends in phases with each pattern."""
    phases = read_table(spark, data_dir, "phases")
    listed = phases.agg(F.sum(F.size("jobs").cast("long"))).first()[0] or 0
    return job_pattern_time_of(in_tasks(phases, listed))


def pattern_pair_time_of(phases: DataFrame) -> DataFrame:
    """Per unordered pair of distinct patterns of a phase: phases and usable time.

    Rows are first pre-aggregated per distinct pattern set (partially, before
    any shuffle); the pairs of a set are then made once per set rather than
    once per phase.
    """
    ids = F.array_sort(F.array_distinct("patterns"))
    per_set = (
        patterned_phases(phases)
        .select(ids.alias("_ids"), "duration")
        .groupBy("_ids")
        .agg(F.count(F.lit(1)).alias("_n"), _sum_finite().alias("_d"))
    )
    pairs = F.flatten(
        F.transform(
            "_ids",
            lambda a, i: F.transform(
                F.slice("_ids", i + 2, F.size("_ids")), lambda b: F.struct(a.alias("pattern_a"), b.alias("pattern_b"))
            ),
        )
    )
    exploded = per_set.select(F.inline(pairs), "_n", "_d")
    return exploded.groupBy("pattern_a", "pattern_b").agg(
        F.sum("_n").alias("phases"), F.sum("_d").alias("total_duration")
    )


def pattern_pair_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total time and number of phases in which two patterns occur together."""
    return pattern_pair_time_of(phases_of(spark, data_dir))


def job_presence_span_of(phases: DataFrame) -> DataFrame:
    """Per job: rows listing it, their usable time, first start and last end (µs)."""
    rows = active_phases(phases).select(
        F.explode(F.array_distinct("jobs")).alias("job"),
        "duration",
        micros("phase_start").alias("_s"),
        micros("phase_end").alias("_e"),
    ).where(F.col("_s").isNotNull() & F.col("_e").isNotNull())
    return rows.groupBy("job").agg(
        F.count(F.lit(1)).alias("phases"),
        _sum_finite().alias("total_duration"),
        F.min("_s").alias("first_start"),
        F.max("_e").alias("last_end"),
    )


def job_presence_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, how many phases list it, their time, and its first start and last end."""
    return job_presence_span_of(phases_of(spark, data_dir))


# Data quality ----------------------------------------------------------------


def phase_encoding_issues_of(phases: DataFrame) -> DataFrame:
    """One row per phase row and contradiction between its idle markers and counts."""
    idle_j = is_none_list("jobs")
    idle_p = is_none_list("patterns")

    def wrong(count: str, ids: str, idle: Column) -> Column:
        expected = F.when(idle, F.lit(0)).otherwise(F.size(ids))
        return F.col(count).isNotNull() & (F.col(count) != expected)

    issues = F.array(
        F.when(idle_j != idle_p, F.lit("idle_mismatch")),
        F.when(F.col("npatterns").isNull(), F.lit("npatterns_null")),
        F.when(F.col("njobs").isNull(), F.lit("njobs_null")),
        F.when(wrong("npatterns", "patterns", idle_p), F.lit("npatterns_wrong")),
        F.when(wrong("njobs", "jobs", idle_j), F.lit("njobs_wrong")),
    )
    flagged = phases.select("trace_id", "phase_start", "phase_end", "duration", F.explode(issues).alias("issue"))
    return flagged.where(F.col("issue").isNotNull())


def phase_encoding_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag typed phases whose idle markers or stored counts contradict each other."""
    return phase_encoding_issues_of(phases_of(spark, data_dir))


def distinct_phases_of(phases: DataFrame) -> DataFrame:
    """Exact repeated rows removed (lists item by item; NaN equals NaN, null equals null)."""
    return phases.select(*PHASE_COLUMNS).dropDuplicates()


def distinct_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cleaned copy of the typed phases with exact repeated rows removed."""
    return distinct_phases_of(phases_of(spark, data_dir))


def write_distinct_phases(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the deduplicated phase table as Parquet; fails if ``path`` exists."""
    distinct_phases(spark, data_dir).write.mode("errorifexists").parquet(path)


# Interval checks ---------------------------------------------------------------


def _timed_distinct(phases: DataFrame, chunk_micros: int, active_only: bool = False) -> DataFrame:
    """Distinct rows with integer start and end, partitioned by (trace, chunk).

    The de-duplication, the windows and the chunk joins all reuse the one
    hash partitioning on ``(trace_id, _chunk)``.
    """
    timed = phases.select(*PHASE_COLUMNS, micros("phase_start").alias("start_us"), micros("phase_end").alias("end_us"))
    timed = timed.where(F.col("start_us").isNotNull() & F.col("end_us").isNotNull())
    if active_only:
        timed = active_phases(timed)
    return with_chunks(timed, "trace_id", "start_us", chunk_micros).dropDuplicates()


def trace_continuity_check_of(phases: DataFrame, chunk_micros: int = DEFAULT_CHUNK_MICROS) -> DataFrame:
    """Gaps and overlaps between consecutive distinct phases of each trace."""
    gaps = continuity_gaps(_timed_distinct(phases, chunk_micros))
    return gaps.select("trace_id", "prev_end", "next_start", "gap")


def trace_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between consecutive phases of each trace."""
    return trace_continuity_check_of(phases_of(spark, data_dir))


def busy_periods_of(phases: DataFrame, chunk_micros: int = DEFAULT_CHUNK_MICROS) -> DataFrame:
    """Runs of overlapping or touching non-idle phases merged into periods."""
    periods = merge_periods(_timed_distinct(phases, chunk_micros, active_only=True))
    return periods.select(
        "trace_id", "period_start", "period_end", "phases",
        (F.col("period_end") - F.col("period_start")).alias("busy_duration"),
    )


def busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge runs of consecutive non-idle phases of each trace into busy periods."""
    return busy_periods_of(phases_of(spark, data_dir))


def pattern_transitions_of(phases: DataFrame, chunk_micros: int = DEFAULT_CHUNK_MICROS) -> DataFrame:
    """How often the pattern set changes from one set to another between
    consecutive distinct phases of a trace, over all traces.

    A phase's set is its distinct pattern ids sorted and joined by ``,``
    (``-1`` for none). Phases are ordered by start, end and set within their
    trace; a pair counts when the two sets differ.
    """
    timed = _timed_distinct(phases, chunk_micros)
    keyed = timed.withColumn("pattern_set", F.array_join(F.array_sort(F.array_distinct("patterns")), ","))
    paired = with_previous(keyed, ["pattern_set"])
    changes = paired.where(F.col("_prev_pattern_set").isNotNull() & (F.col("_prev_pattern_set") != F.col("pattern_set")))
    return changes.groupBy(F.col("_prev_pattern_set").alias("from_patterns"), F.col("pattern_set").alias("to_patterns")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def pattern_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of pattern-set changes between consecutive phases of the traces."""
    return pattern_transitions_of(phases_of(spark, data_dir))


def hourly_idle_share_by_trace_of(phases: DataFrame) -> DataFrame:
    """Per trace and UTC hour of phase start: usable time, idle time, idle percent.

    A phase counts wholly in the hour its start falls in; rows whose start is
    not whole microseconds are left out.
    """
    hour_us = F.floor(micros("phase_start") / F.lit(3_600_000_000)).cast("long") * F.lit(3_600_000_000)
    timed = phases.withColumn("_hour", hour_us).where(F.col("_hour").isNotNull())
    parts = _idle_parts(timed, ["trace_id", "_hour"])
    return _with_idle_pct(parts).select(
        "trace_id", F.timestamp_micros("_hour").alias("hour"), "total_duration", "idle_duration", "idle_pct"
    )


def hourly_idle_share_by_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace and hour, the idle part of phase time, in percent."""
    return hourly_idle_share_by_trace_of(phases_of(spark, data_dir))


# Pattern searches ------------------------------------------------------------


def batch_pattern_search_of(phases: DataFrame, searches: DataFrame) -> DataFrame:
    """Every stored search run against the phases: ``search_id, trace_id, phase_start, phase_end``."""
    return match_searches(phases, searches, keep=("trace_id", "phase_start", "phase_end"))


def batch_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stored pattern search and return the matching time slots per search."""
    return batch_pattern_search_of(phases_of(spark, data_dir), read_table(spark, data_dir, "pattern_searches"))

