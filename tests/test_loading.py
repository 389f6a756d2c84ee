"""Loads and feeds whose batches lack some kind of line, and copies that arrive late.

All lines are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from phasewise.operators.approx import approx_quantiles

GOOD, IDLE, BAD = "0;10;10;1;1;7;1", "10;15;5;-1;0;-1;0", "1;2"
LINES = "trace_id long, file_name string, line_no long, line string"
MESSAGES = "msg_id long, trace_id long, arrived_at timestamp, line string"
DAY = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def test_sketch_is_exact_for_small_groups(spark):
    probabilities = (0.25, 0.5, 0.75, 0.95, 0.99)
    rows = spark.range(1, 100).select(F.col("id").alias("n"), F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("v"))
    found = approx_quantiles(rows, "v", probabilities, by=["n"]).collect()
    assert len(found) == 99 * len(probabilities)
    assert all(r.value == int(r.n * r.p + 1e-9) for r in found)
