"""Row filters over typed phases.

Each test reads the same column the analysis it serves reads: idleness is
told by the job list in some analyses and by the pattern list or the stored
pattern count in others, and the encodings are not checked against each
other. A null count fails every count test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phasewise.functions.columns import finite, is_none_list


def active_phases(df: DataFrame) -> DataFrame:
    """Phases whose job list is not exactly ``["-1"]``."""
    return df.where(~is_none_list("jobs"))


def idle_phases(df: DataFrame) -> DataFrame:
    """Phases whose job list is exactly ``["-1"]``."""
    return df.where(is_none_list("jobs"))


def patterned_phases(df: DataFrame) -> DataFrame:
    """Phases whose pattern list is not exactly ``["-1"]``."""
    return df.where(~is_none_list("patterns"))


def single_pattern_phases(df: DataFrame) -> DataFrame:
    """Phases whose stored pattern count is 1."""
    return df.where(F.col("npatterns") == 1)


def multi_pattern_phases(df: DataFrame) -> DataFrame:
    """Phases whose stored pattern count is neither 0 nor 1."""
    return df.where(~F.col("npatterns").isin(0, 1))


def any_pattern_phases(df: DataFrame) -> DataFrame:
    """Phases whose stored pattern count is not 0."""
    return df.where(F.col("npatterns") != 0)


def usable_durations(df: DataFrame, col: str = "duration") -> DataFrame:
    """Rows whose duration is a finite number."""
    return df.where(finite(col))


def phases_containing(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Phases holding every wanted pattern id as a whole list item.

    The stored pattern count must be at least the number of wanted ids
    (repeats counted). Ids match as exact strings, so ``11`` is not ``1`` and
    ``07`` is not ``7``. An empty search is rejected.
    """
    wanted = list(wanted)
    if not wanted:
        raise ValueError("a pattern search needs at least one wanted id")
    cond = F.col("npatterns") >= len(wanted)
    for w in wanted:
        cond = cond & F.array_contains("patterns", F.lit(w))
    return df.where(cond)
