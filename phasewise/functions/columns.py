"""Column expressions for the phase data model.

All helpers return ``Column`` objects built from Spark built-ins, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The id written in a list that stands for "no pattern" or "no job".
NO_ID = "-1"

# A decimal number as trace files write durations: optional sign, digits with
# an optional point, optional exponent. A comma is not a decimal point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A whole number as trace files write counts and timestamps. Both patterns end
# in \z (the very end), since $ would also accept a trailing line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_none_list(c: Column | str) -> Column:
    """True when a list column is exactly ``["-1"]`` (idle or no pattern)."""
    return _col(c) == F.array(F.lit(NO_ID))


def finite(c: Column | str) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def listed_ids(ids: Column | str, count: Column | str) -> Column:
    """The ids a phase lists, one array item per id.

    A list whose stored count is 1 is one id, its items joined by ``,``. A null
    count fails the test and the list is used as it is.
    """
    ids_c = _col(ids)
    return F.when(_col(count) == 1, F.array(F.array_join(ids_c, ","))).otherwise(ids_c)


def parse_id_list(text: Column | str) -> Column:
    """Split a ``,``-separated id list, dropping trailing empty items."""
    stripped = F.rtrim(_col(text), F.lit(","))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )


def strict_int(text: Column | str, type_: str = "int") -> Column:
    """Parse text holding only a (signed) whole number; null otherwise.

    Unlike a plain cast this does not trim spaces, and out-of-range values
    give null instead of an error.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_))


def parse_int(text: Column | str) -> Column:
    """Alias of :func:`strict_int` for 32-bit counts."""
    return strict_int(text, "int")


def micros(text: Column | str) -> Column:
    """Whole microseconds since the epoch written as text; null otherwise."""
    return strict_int(text, "bigint")
