"""Readers: Parquet tables, raw trace lines and trace text files."""

from phasewise.sources.lines import (
    PHASE_COLUMNS,
    bad_lines,
    classify_lines,
    parse_phase_lines,
    read_phases,
    read_trace_text,
)
from phasewise.sources.tables import read_table

__all__ = [
    "PHASE_COLUMNS",
    "bad_lines",
    "classify_lines",
    "read_phases",
    "read_table",
    "read_trace_text",
]
