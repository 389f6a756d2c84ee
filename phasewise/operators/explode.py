"""Membership rows: one row per id listed in a phase.

Every listed id gets the phase's full duration and an id listed twice counts
twice; nothing is divided among the members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.functions.columns import listed_ids


def explode_ids(
    df: DataFrame,
    ids: str,
    count: str,
    out: str,
    keep: tuple[str, ...] = ("duration",),
    join_single: bool = True,
) -> DataFrame:
    """One ``(*keep, out)`` row per id in list column ``ids``.

    With ``join_single``, a list whose stored ``count`` is 1 is one id, its
    items joined by ``,``.
    """
    items = listed_ids(ids, count) if join_single else F.col(ids)
    return df.select(*keep, F.explode(items).alias(out))


def explode_jobs(df: DataFrame, keep: tuple[str, ...] = ("duration",)) -> DataFrame:
    """One row per listed job, column ``job``."""
    return explode_ids(df, "jobs", "njobs", "job", keep)


def explode_patterns(
    df: DataFrame, keep: tuple[str, ...] = ("duration",), join_single: bool = True
) -> DataFrame:
    """One row per listed pattern, column ``pattern``."""
    return explode_ids(df, "patterns", "npatterns", "pattern", keep, join_single)


def time_slots(df: DataFrame) -> DataFrame:
    """``(phase_start, phase_end)`` of each phase, as written; no sorting or merging."""
    return df.select("phase_start", "phase_end")
