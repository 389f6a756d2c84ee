"""Trace reports from raw trace lines.

Each ``<report>(spark, data_dir)`` function reads the ``phase_lines`` table of
``data_dir``, keeps the good lines (headers skipped, bad lines left out,
repeats kept) and returns one analysis of :mod:`phasewise.plans.analyses`.
Distributions and histograms parse the text once and write the measured
values to the checkpoint folder, so their passes do not parse it again.

:func:`run_trace_reports` is the batch job behind ``python -m phasewise``: it
parses the lines once into a typed Parquet table below the output folder,
then writes all eighteen reports as text folders next to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.plans import analyses as A
from phasewise.session import fresh_dir
from phasewise.sinks import reports as R
from phasewise.sources.lines import parse_phase_lines
from phasewise.sources.tables import read_spread, stored


def parsed_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed phases of the good lines of ``<data_dir>/phase_lines.parquet``."""
    return parse_phase_lines(read_spread(spark, data_dir, "phase_lines"))


def active_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, extremes and exact quartiles of the duration of non-idle phases."""
    return A.active_duration_stats(parsed_phases(spark, data_dir), materialize=True)


def active_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width duration buckets of non-idle phases."""
    return A.active_duration_histogram(parsed_phases(spark, data_dir), materialize=True)


def idle_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, extremes and exact quartiles of the duration of idle phases."""
    return A.idle_duration_stats(parsed_phases(spark, data_dir), materialize=True)


def idle_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width duration buckets of idle phases."""
    return A.idle_duration_histogram(parsed_phases(spark, data_dir), materialize=True)


def pattern_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the stored pattern count of non-idle phases."""
    return A.pattern_count_stats(parsed_phases(spark, data_dir), materialize=True)


def pattern_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width buckets of the stored pattern count of non-idle phases."""
    return A.pattern_count_histogram(parsed_phases(spark, data_dir), materialize=True)


def job_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the stored job count of non-idle phases."""
    return A.job_count_stats(parsed_phases(spark, data_dir), materialize=True)


def job_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width buckets of the stored job count of non-idle phases."""
    return A.job_count_histogram(parsed_phases(spark, data_dir), materialize=True)


def single_pattern_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pattern alone in its phase, the duration distribution."""
    return A.single_pattern_duration_stats(parsed_phases(spark, data_dir), materialize=True)


def single_pattern_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pattern alone in its phase, five duration buckets with its own edges."""
    return A.single_pattern_duration_histogram(parsed_phases(spark, data_dir), materialize=True)


def job_total_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the total time each job is present in patterned phases."""
    return A.job_total_duration_stats(parsed_phases(spark, data_dir), materialize=True)


def job_total_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five equal-width buckets of the per-job totals."""
    return A.job_total_duration_histogram(parsed_phases(spark, data_dir), materialize=True)


def top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten jobs with the largest totals, largest first."""
    return A.top_jobs(parsed_phases(spark, data_dir))


def total_idle_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total duration of idle phases."""
    return A.total_idle_duration(parsed_phases(spark, data_dir))


def single_pattern_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pattern's share of the time of single-pattern phases."""
    return A.single_pattern_share(parsed_phases(spark, data_dir))


def multi_pattern_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pattern's share of the time of phases with several patterns."""
    return A.multi_pattern_share(parsed_phases(spark, data_dir))


def top_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest pattern shares, one pattern per distinct share."""
    return A.top_patterns(parsed_phases(spark, data_dir))


def pattern_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time slots of phases holding patterns 1, 2, 3 and 4 together."""
    return A.pattern_time_slots(parsed_phases(spark, data_dir))


def pattern_time_slots_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-slot report lines (``Plage horaire : <start> - <end>``)."""
    return R.render_time_slots(A.pattern_time_slots(parsed_phases(spark, data_dir))).select("line")


@dataclass(frozen=True)
class Report:
    """One text report: its analysis, its renderer and whether it is one ordered file."""

    name: str
    analysis: Callable[[DataFrame], DataFrame]
    render: Callable[[DataFrame], DataFrame]
    single_file: bool = True


def _pattern_stats_render(df: DataFrame) -> DataFrame:
    return R.render_stats(df, first_quartile_label="premier quartile :")


def _top_jobs_render(df: DataFrame) -> DataFrame:
    return R.render_pairs(df, "job", "total_duration", [F.col("rank")])


def _shares_render(df: DataFrame) -> DataFrame:
    return R.render_percentages(df, [F.col("pattern")])


def _top_patterns_render(df: DataFrame) -> DataFrame:
    # The ranking report lists the smallest of the ten shares first.
    return R.render_percentages(df, [-F.col("rank")])


# The eighteen reports of a trace, in the order they are written.
REPORTS: tuple[Report, ...] = (
    Report("active_duration_stats", A.active_duration_stats, R.render_stats),
    Report("active_duration_histogram", A.active_duration_histogram, R.render_intervals),
    Report("idle_duration_stats", A.idle_duration_stats, R.render_stats),
    Report("idle_duration_histogram", A.idle_duration_histogram, R.render_bucket_pairs),
    Report("single_pattern_duration_stats", A.single_pattern_duration_stats, R.render_pattern_stats),
    Report("single_pattern_duration_histogram", A.single_pattern_duration_histogram, R.render_pattern_histogram),
    Report("pattern_count_stats", A.pattern_count_stats, _pattern_stats_render),
    Report("pattern_count_histogram", A.pattern_count_histogram, R.render_bucket_pairs),
    Report("job_count_stats", A.job_count_stats, R.render_stats),
    Report("job_count_histogram", A.job_count_histogram, R.render_bucket_pairs),
    Report("job_total_duration_stats", A.job_total_duration_stats, R.render_stats),
    Report("job_total_duration_histogram", A.job_total_duration_histogram, R.render_bucket_pairs),
    Report("top_jobs", A.top_jobs, _top_jobs_render),
    Report("total_idle_duration", A.total_idle_duration, R.render_idle_total),
    Report("single_pattern_share", A.single_pattern_share, _shares_render),
    Report("multi_pattern_share", A.multi_pattern_share, _shares_render),
    Report("top_patterns", A.top_patterns, _top_patterns_render),
    Report("pattern_time_slots", A.pattern_time_slots, R.render_time_slots, single_file=False),
)


def render_all(phases: DataFrame, reports: Sequence[Report] = REPORTS) -> DataFrame:
    """Every report's lines as one DataFrame ``(report, line)``, not ordered."""
    parts = [r.render(r.analysis(phases)).select(F.lit(r.name).alias("report"), "line") for r in reports]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eighteen reports of the trace lines rendered as text lines; the lines are parsed once."""
    return render_all(stored(parsed_phases(spark, data_dir), "parsed-phases"))


def run_analysis(
    spark: SparkSession,
    name: str,
    lines: DataFrame,
    output: str,
    wanted: Sequence[str] = A.DEFAULT_WANTED,
) -> str:
    """Run one named report over ``lines`` and write it to ``output``.

    The lines are parsed once into a table that the passes of the report read.
    ``output`` must not exist. Returns ``output``.
    """
    by_name = {r.name: r for r in REPORTS}
    if name not in by_name:
        raise ValueError(f"unknown report {name!r}; known: {', '.join(by_name)}")
    report = by_name[name]
    phases = stored(parse_phase_lines(lines), "parsed-phases")
    result = A.pattern_time_slots(phases, wanted) if name == "pattern_time_slots" else report.analysis(phases)
    R.write_report(report.render(result), output, single_file=report.single_file)
    return output


def run_reports(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    wanted: Sequence[str] = A.DEFAULT_WANTED,
    reports: Sequence[Report] = REPORTS,
) -> list[str]:
    """Parse ``lines`` once and write every report below ``output_dir``.

    The typed phases are written first as ``<output_dir>/_phases`` (Parquet),
    which cuts the lineage: the reports scan that columnar table instead of
    parsing the text again. Each report goes to ``<output_dir>/<name>`` and a
    folder that already exists is an error. Returns the written folders.
    """
    wanted = list(wanted)
    if not wanted:
        raise ValueError("a pattern search needs at least one wanted id")
    table = os.path.join(output_dir, "_phases")
    parse_phase_lines(lines).write.mode("errorifexists").parquet(table)
    phases = spark.read.parquet(table)
    written = []
    for r in reports:
        result = (
            A.pattern_time_slots(phases, wanted) if r.name == "pattern_time_slots" else r.analysis(phases)
        )
        path = os.path.join(output_dir, r.name)
        R.write_report(r.render(result), path, single_file=r.single_file)
        written.append(path)
    return written


def run_trace_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eighteen reports of ``phase_lines`` to a fresh folder and read them back.

    Returns ``(report, line)`` rows of the written text folders.
    """
    out = fresh_dir(spark, "trace-reports")
    written = run_reports(spark, read_spread(spark, data_dir, "phase_lines"), out)
    text = spark.read.text(written)
    folder = F.regexp_extract(F.input_file_name(), r"/([^/]+)/part-[^/]*$", 1)
    return text.select(folder.alias("report"), F.col("value").alias("line"))
