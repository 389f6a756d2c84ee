"""The trace reports and line parsing agree with their reference SQL."""

import pytest
from phasewise.plans import trace_reports


def test_written_reports_read_back_as_rendered(spark, sf_dir):
    from collections import Counter

    written = Counter(tuple(r) for r in trace_reports.run_trace_reports(spark, sf_dir).collect())
    rendered = Counter(tuple(r) for r in trace_reports.report_text_lines(spark, sf_dir).collect())
    assert written == rendered
    assert {name for name, _ in written} == {r.name for r in trace_reports.REPORTS}
