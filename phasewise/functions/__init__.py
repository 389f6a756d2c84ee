"""Column expressions shared by the operators."""

from phasewise.functions.columns import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NO_ID,
    finite,
    is_none_list,
    listed_ids,
    micros,
    parse_id_list,
    parse_int,
    strict_int,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "NO_ID",
    "finite",
    "is_none_list",
    "listed_ids",
    "micros",
    "parse_id_list",
    "parse_int",
    "strict_int",
]
