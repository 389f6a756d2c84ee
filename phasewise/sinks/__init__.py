"""Writers: text reports and tables."""

from phasewise.sinks.reports import write_report

__all__ = ["write_report"]
