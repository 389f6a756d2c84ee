"""Approximate analyses stay within their stated error bounds of the exact answers."""


from phasewise.functions.columns import finite, is_none_list
from phasewise.plans import phase_table


def test_distinct_jobs_within_five_percent(spark, sf_dir):
    exact = {r["trace_id"]: r["jobs"] for r in phase_table.distinct_jobs_by_trace(spark, sf_dir).collect()}
    approx = {r["trace_id"]: r["approx_jobs"] for r in phase_table.approx_distinct_jobs_by_trace(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    for t, n in exact.items():
        assert abs(approx[t] - n) <= 0.05 * n


def _rank_ok(sorted_values, value, p):
    n = len(sorted_values)
    target = int(n * p)
    lo = sorted_values.index(value)
    hi = n - 1 - sorted_values[::-1].index(value)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def _active_durations(spark, data_dir):
    phases = phase_table.phases_of(spark, data_dir)
    return phases.where(~is_none_list("jobs") & finite("duration"))


def test_quartiles_within_rank_error(spark, sf_dir):
    xs = sorted(r[0] for r in _active_durations(spark, sf_dir).select("duration").collect())
    row = phase_table.approx_active_duration_quartiles(spark, sf_dir).collect()[0]
    assert row["n"] == len(xs)
    for p, c in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        assert _rank_ok(xs, row[c], p)


def test_trace_percentiles_within_rank_error(spark, sf_dir):
    by_trace = {}
    for r in _active_durations(spark, sf_dir).select("trace_id", "duration").collect():
        by_trace.setdefault(r[0], []).append(r[1])
    rows = phase_table.approx_duration_quantiles_by_trace(spark, sf_dir).collect()
    assert {(r["trace_id"], r["p"]) for r in rows} == {(t, p) for t in by_trace for p in (0.5, 0.95, 0.99)}
    for r in rows:
        assert _rank_ok(sorted(by_trace[r["trace_id"]]), r["value"], r["p"])


def test_approx_top_jobs_bounds(spark, sf_dir):
    from phasewise.plans import analyses as A

    usable = phase_table.phases_of(spark, sf_dir).where(finite("duration"))
    exact = {r["job"]: r["total_duration"] for r in A.job_totals(usable).collect()}
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    rows = phase_table.approx_top_jobs(spark, sf_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, min(10, len(exact)) + 1))
    for r in rows:
        assert exact[r["job"]] >= 0.99 * tenth
        assert abs(r["total_duration"] - exact[r["job"]]) <= 0.01 * abs(exact[r["job"]])
