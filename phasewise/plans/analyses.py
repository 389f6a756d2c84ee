"""The eleven trace analyses and their eighteen results, over typed phases.

Each function takes a typed phase DataFrame (as :func:`parse_phase_lines`
gives, or the ``phases`` table) and returns a lazy result DataFrame:

* distributions: ``n, mean, min, max, q1, median, q3`` (exact quartiles),
* histograms: ``bucket, lower, upper, n`` (five equal-width buckets),
* shares: ``pattern, total_duration, pct``,
* rankings with a ``rank`` column starting at 1.

Which column tells a phase is idle differs between analyses on purpose (see
:mod:`phasewise.operators.filters`). Distributions and histograms take
``materialize``: write the measured values once before the passes that read
them (worth it when the phases are parsed from text on the fly).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.functions.columns import strict_int
from phasewise.operators.explode import explode_jobs, explode_patterns, time_slots
from phasewise.operators.filters import (
    active_phases,
    any_pattern_phases,
    idle_phases,
    multi_pattern_phases,
    patterned_phases,
    phases_containing,
    single_pattern_phases,
)
from phasewise.operators.ranking import share_of_total, top_k, top_k_distinct, total
from phasewise.operators.stats import distribution, histogram

# The pattern ids the time-slot search runs with by default.
DEFAULT_WANTED = ("1", "2", "3", "4")
HISTOGRAM_BUCKETS = 5
TOP = 10


def active_duration_stats(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Distribution of the duration of non-idle phases (job list not ``["-1"]``)."""
    return distribution(active_phases(phases), "duration", materialize=materialize)


def active_duration_histogram(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Five equal-width buckets of the duration of non-idle phases."""
    return histogram(active_phases(phases), "duration", HISTOGRAM_BUCKETS, materialize=materialize)


def idle_duration_stats(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Distribution of the duration of idle phases (job list ``["-1"]``)."""
    return distribution(idle_phases(phases), "duration", materialize=materialize)


def idle_duration_histogram(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Five equal-width buckets of the duration of idle phases."""
    return histogram(idle_phases(phases), "duration", HISTOGRAM_BUCKETS, materialize=materialize)


def pattern_count_stats(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Distribution of the stored pattern count of non-idle phases."""
    return distribution(active_phases(phases), "npatterns", materialize=materialize)


def pattern_count_histogram(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Five equal-width buckets of the stored pattern count of non-idle phases."""
    return histogram(active_phases(phases), "npatterns", HISTOGRAM_BUCKETS, materialize=materialize)


def job_count_stats(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Distribution of the stored job count of non-idle phases."""
    return distribution(active_phases(phases), "njobs", materialize=materialize)


def job_count_histogram(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Five equal-width buckets of the stored job count of non-idle phases."""
    return histogram(active_phases(phases), "njobs", HISTOGRAM_BUCKETS, materialize=materialize)


def single_pattern_durations(phases: DataFrame) -> DataFrame:
    """``(pattern int, duration)`` of phases where one pattern is alone.

    The stored count must be 1 and the list not ``["-1"]``. The pattern key
    is the list joined by ``,`` read as an integer, so ``07`` and ``7`` are one
    pattern; keys that are no integer are left out.
    """
    alone = single_pattern_phases(patterned_phases(phases))
    key = strict_int(F.array_join("patterns", ","))
    return alone.select(key.alias("pattern"), "duration").where(F.col("pattern").isNotNull())


def single_pattern_duration_stats(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Per pattern alone in its phase, the distribution of the phase duration."""
    return distribution(single_pattern_durations(phases), "duration", by=["pattern"], materialize=materialize)


def single_pattern_duration_histogram(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Per pattern alone in its phase, five duration buckets with its own edges."""
    return histogram(single_pattern_durations(phases), "duration", HISTOGRAM_BUCKETS, by=["pattern"], materialize=materialize)


def job_totals(phases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total time each job is present in patterned phases: ``(*by, job, total_duration)``.

    Every listed job gets the phase's full duration, an id listed twice counts
    twice, and a list whose stored count is 1 is one id. Job ``-1`` is an
    ordinary id here.
    """
    by = list(by)
    members = explode_jobs(patterned_phases(phases), keep=(*by, "duration"))
    return total(members, by=[*by, "job"])


def job_total_duration_stats(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Distribution of the per-job totals."""
    return distribution(job_totals(phases), "total_duration", materialize=materialize)


def job_total_duration_histogram(phases: DataFrame, materialize: bool = False) -> DataFrame:
    """Five equal-width buckets of the per-job totals."""
    return histogram(job_totals(phases), "total_duration", HISTOGRAM_BUCKETS, materialize=materialize)


def top_jobs(phases: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` jobs with the largest totals: ``rank, job, total_duration``."""
    return top_k(job_totals(phases), "total_duration", "job", k).select("rank", "job", "total_duration")


def total_idle_duration(phases: DataFrame) -> DataFrame:
    """One row: the summed duration of idle phases, 0.0 when there are none."""
    return total(idle_phases(phases))


def single_pattern_share(phases: DataFrame) -> DataFrame:
    """Each pattern's share of the time of single-pattern phases.

    The list of a phase with stored count 1 is one id, as written.
    """
    members = explode_patterns(single_pattern_phases(phases))
    return share_of_total(total(members, by=["pattern"]))


def multi_pattern_share(phases: DataFrame) -> DataFrame:
    """Each pattern's share of the time of phases with several patterns."""
    members = explode_patterns(multi_pattern_phases(phases), join_single=False)
    return share_of_total(total(members, by=["pattern"]))


def pattern_shares(phases: DataFrame) -> DataFrame:
    """Each pattern's share of the time of phases with a pattern count not 0."""
    members = explode_patterns(any_pattern_phases(phases))
    return share_of_total(total(members, by=["pattern"]))


def top_patterns(phases: DataFrame, k: int = TOP) -> DataFrame:
    """Ten largest shares, one pattern (the smallest id) per distinct share.

    Shares are taken over all patterns before the cut.
    """
    ranked = top_k_distinct(pattern_shares(phases), "pct", "pattern", k)
    return ranked.select("rank", "pattern", "total_duration", "pct")


def top_patterns_keep_ties(phases: DataFrame, k: int = TOP) -> DataFrame:
    """Ten largest shares, tied patterns each taking a place."""
    ranked = top_k(pattern_shares(phases), "pct", "pattern", k)
    return ranked.select("rank", "pattern", "total_duration", "pct")


def pattern_time_slots(phases: DataFrame, wanted: Sequence[str] = DEFAULT_WANTED) -> DataFrame:
    """Start and end of every phase holding all wanted patterns; no shuffle."""
    return time_slots(phases_containing(phases, wanted))
