"""Randomised properties: exact order statistics, histogram totals and share
totals hold for any values, groups and partitioning."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from phasewise.operators.ranking import share_of_total, total
from phasewise.operators.stats import histogram, quantiles

VALUES = st.lists(
    st.one_of(
        st.integers(min_value=-1000, max_value=1000).map(float),
        st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False),
    ),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, xs, groups, parts):
    rows = [(f"g{i % groups}", x) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "g string, x double").repartition(parts)


@SETTINGS
@given(xs=VALUES, groups=st.integers(1, 3), parts=st.integers(1, 5))
def test_quantiles_follow_the_sorted_position(spark, xs, groups, parts):
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in quantiles(frame(spark, xs, groups, parts), "x", probs, by=["g"]).collect()}
    for g in {f"g{i % groups}" for i in range(len(xs))}:
        s = sorted(x for i, x in enumerate(xs) if f"g{i % groups}" == g)
        for p in probs:
            assert got[(g, p)] == s[min(int(len(s) * p), len(s) - 1)]


@SETTINGS
@given(xs=VALUES, groups=st.integers(1, 3), parts=st.integers(1, 5), k=st.integers(1, 7))
def test_histogram_counts_cover_every_value(spark, xs, groups, parts, k):
    rows = histogram(frame(spark, xs, groups, parts), "x", k, by=["g"]).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r["g"], []).append(r)
    for g, buckets in by_group.items():
        values = [x for i, x in enumerate(xs) if f"g{i % groups}" == g]
        assert sum(b["n"] for b in buckets) == len(values)
        assert len(buckets) == (k if max(values) > min(values) else 1)
        assert min(b["lower"] for b in buckets) == min(values)
        assert max(b["upper"] for b in buckets) == max(values)


@SETTINGS
@given(
    xs=st.lists(st.integers(min_value=0, max_value=10**6).map(float), min_size=1, max_size=60),
    groups=st.integers(1, 6),
    parts=st.integers(1, 5),
)
def test_shares_sum_to_one_hundred(spark, xs, groups, parts):
    df = frame(spark, xs, groups, parts).withColumnRenamed("x", "duration")
    rows = share_of_total(total(df, by=["g"])).collect()
    if sum(xs) == 0:
        assert all(r["pct"] is None for r in rows)
    else:
        assert math.isclose(sum(r["pct"] for r in rows), 100.0, rel_tol=1e-9)
