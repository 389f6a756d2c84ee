"""Golden results on a twelve-line trace, and edge cases of each rule.

The trace below is made up for the tests: it has even group sizes, values on
bucket edges, empty buckets, tied pattern shares and a pattern ``11`` that a
search for ``1`` must not match.
"""

import math
import os

import pytest

from phasewise.operators.stats import distribution, histogram, quantiles
from phasewise.plans import analyses as A
from phasewise.plans.trace_reports import REPORTS, render_all, run_reports
from phasewise.sources.lines import bad_lines, parse_phase_lines

TRACE = """start;end;duration;patterns;npatterns;jobs;njobs
0;10;10;1;1;101;1
10;15;5;-1;0;-1;0
15;45;30;1;1;101,102;2
45;65;20;2;1;103;1
65;80;15;-1;0;-1;0
80;140;60;2;1;102;1
140;180;40;1,2;2;101,103;2
180;205;25;-1;0;-1;0
205;255;50;1,2,3,4;4;101,102,104;3
255;365;110;5,4,3,2,1;5;102,103,104,105;4
365;420;55;-1;0;-1;0
420;490;70;2,3,4,11;4;105;1"""


def lines_df(spark, text, file_name="trace.csv"):
    rows = [(1, file_name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "trace_id bigint, file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def phases(spark):
    return parse_phase_lines(lines_df(spark, TRACE)).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def stats_tuple(row):
    return (row["n"], row["mean"], row["min"], row["max"], row["q1"], row["median"], row["q3"])


def hist_rows(df, by=None):
    order = [by, "bucket"] if by else ["bucket"]
    return [(r["lower"], r["upper"], r["n"]) for r in df.orderBy(*order).collect()]


def test_distributions(phases):
    assert stats_tuple(one(A.active_duration_stats(phases))) == (8, 48.75, 10, 110, 30, 50, 70)
    assert stats_tuple(one(A.idle_duration_stats(phases))) == (4, 25, 5, 55, 15, 25, 55)
    assert stats_tuple(one(A.pattern_count_stats(phases))) == (8, 2.375, 1, 5, 1, 2, 4)
    assert stats_tuple(one(A.job_count_stats(phases))) == (8, 1.875, 1, 4, 1, 2, 3)
    assert stats_tuple(one(A.job_total_duration_stats(phases))) == (5, 178, 130, 250, 160, 170, 180)


def test_per_pattern_distribution(phases):
    rows = {r["pattern"]: stats_tuple(r.asDict()) for r in A.single_pattern_duration_stats(phases).collect()}
    assert rows == {1: (2, 20, 10, 30, 10, 30, 30), 2: (2, 40, 20, 60, 20, 60, 60)}


def counts(df):
    return [n for _, _, n in hist_rows(df)]


def test_histograms(phases):
    assert hist_rows(A.active_duration_histogram(phases)) == [
        (10, 30, 2), (30, 50, 2), (50, 70, 2), (70, 90, 1), (90, 110, 1)
    ]
    assert counts(A.idle_duration_histogram(phases)) == [1, 1, 1, 0, 1]
    assert counts(A.pattern_count_histogram(phases)) == [4, 1, 0, 2, 1]
    assert counts(A.job_count_histogram(phases)) == [4, 2, 0, 1, 1]
    assert counts(A.job_total_duration_histogram(phases)) == [1, 2, 1, 0, 1]
    per = A.single_pattern_duration_histogram(phases)
    p1 = [(lo, n) for lo, _, n in hist_rows(per.where("pattern = 1"))]
    assert p1 == [(10, 1), (14, 0), (18, 0), (22, 0), (26, 1)]


def test_totals_and_rankings(phases):
    top = [(r["rank"], r["job"], r["total_duration"]) for r in A.top_jobs(phases).orderBy("rank").collect()]
    assert top == [(1, "102", 250), (2, "105", 180), (3, "103", 170), (4, "104", 160), (5, "101", 130)]
    assert one(A.total_idle_duration(phases))["total_duration"] == 100


def _shares(df):
    return {r["pattern"]: round(r["pct"], 6) for r in df.collect()}


def test_shares(phases):
    assert _shares(A.single_pattern_share(phases)) == {"2": 66.666667, "1": 33.333333}
    assert _shares(A.multi_pattern_share(phases)) == {
        "2": 24.324324, "3": 20.720721, "4": 20.720721, "1": 18.018018, "5": 9.90991, "11": 6.306306
    }
    top = [(r["rank"], r["pattern"]) for r in A.top_patterns(phases).orderBy("rank").collect()]
    assert top == [(1, "2"), (2, "1"), (3, "3"), (4, "5"), (5, "11")]
    ties = [(r["rank"], r["pattern"]) for r in A.top_patterns_keep_ties(phases).orderBy("rank").collect()]
    assert ties == [(1, "2"), (2, "1"), (3, "3"), (4, "4"), (5, "5"), (6, "11")]


def test_time_slots(phases):
    slots = sorted((r[0], r[1]) for r in A.pattern_time_slots(phases).collect())
    assert slots == [("205", "255"), ("255", "365")]
    again = sorted((r[0], r[1]) for r in A.pattern_time_slots(phases, ["1", "1", "2", "2"]).collect())
    assert again == [("205", "255"), ("255", "365")]
    with pytest.raises(ValueError):
        A.pattern_time_slots(phases, [])


def test_report_lines(phases):
    lines = {}
    for r in render_all(phases).collect():
        lines.setdefault(r["report"], []).append(r["line"])
    assert "(moyenne ,48.75)" in lines["active_duration_stats"]
    assert "(troisième quartile ,70.0)" in lines["active_duration_stats"]
    assert "(premier quartile :,1.0)" in lines["pattern_count_stats"]
    assert "Intervalle : 10.0 - 30.0 : 2" in lines["active_duration_histogram"]
    assert "(5.0,1)" in lines["idle_duration_histogram"]
    assert "Motif numero 1 :" in lines["single_pattern_duration_stats"]
    assert "mediane 30.0" in lines["single_pattern_duration_stats"]
    assert "14.0 : 0" in lines["single_pattern_duration_histogram"]
    assert "(102,250.0)" in lines["top_jobs"]
    assert lines["total_idle_duration"] == ["Duree total des phases idle : 100.0"]
    assert "Plage horaire : 205 - 255" in lines["pattern_time_slots"]
    assert any(line.startswith("Pourcentage du pattern 2 : 66.66") for line in lines["single_pattern_share"])


def read_part(folder):
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as f:
        return f.read().splitlines()


def test_run_reports_writes_folders_and_refuses_overwrite(spark, tmp_path):
    out = str(tmp_path / "reports")
    written = run_reports(spark, lines_df(spark, TRACE), out)
    assert len(written) == len(REPORTS) == 18
    assert read_part(written[0])[0] == "(moyenne ,48.75)"
    assert read_part(os.path.join(out, "top_patterns"))[0].startswith("Pourcentage du pattern 11 :")
    with pytest.raises(Exception):
        run_reports(spark, lines_df(spark, TRACE), out)


# Edge cases -------------------------------------------------------------------


def values(spark, xs, by=None):
    xs = [None if x is None else float(x) for x in xs]
    if by is None:
        return spark.createDataFrame([(x,) for x in xs], "x double")
    return spark.createDataFrame(list(zip(by, xs)), "g string, x double")


def test_quantile_rule(spark):
    q = {r["p"]: r["value"] for r in quantiles(values(spark, [1, 2, 3, 4]), "x", [0.25, 0.5, 0.75, 1.0]).collect()}
    assert q == {0.25: 2, 0.5: 3, 0.75: 4, 1.0: 4}


def test_bucket_edges(spark):
    assert [n for _, _, n in hist_rows(histogram(values(spark, range(11)), "x"))] == [2, 2, 2, 2, 3]
    assert [n for _, _, n in hist_rows(histogram(values(spark, [0, 0.7, 3.5]), "x"))] == [2, 0, 0, 0, 1]
    assert hist_rows(histogram(values(spark, [3, 3]), "x")) == [(3, 3, 2)]


def test_skipped_values_and_empty_input(spark):
    d = one(distribution(values(spark, [1, None, math.nan, 3, math.inf]), "x"))
    assert (d["n"], d["mean"]) == (2, 2)
    assert distribution(values(spark, []), "x").count() == 0
    assert histogram(values(spark, []), "x").count() == 0


def test_heavy_tail_quantiles_match_sorting(spark):
    # Heavy-tailed, repeated and negative values in two groups of different sizes.
    import random

    rnd = random.Random(7)
    xs = [rnd.paretovariate(0.7) * (1 if rnd.random() < 0.9 else -1) for _ in range(3000)]
    xs += [5.0] * 500 + [0.0] * 100
    gs = ["a" if i % 3 else "b" for i in range(len(xs))]
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in quantiles(values(spark, xs, gs), "x", probs, by=["g"]).collect()}
    for g in ("a", "b"):
        s = sorted(x for x, k in zip(xs, gs) if k == g)
        for p in probs:
            assert got[(g, p)] == s[min(int(len(s) * p), len(s) - 1)]


def test_single_count_list_is_one_id(spark):
    p = parse_phase_lines(lines_df(spark, "0;5;5;1;1;a,a;2\n0;5;5;1;1;a,b;1"))
    totals = {r["job"]: r["total_duration"] for r in A.job_totals(p).collect()}
    assert totals == {"a": 10, "a,b": 5}


def test_idle_by_job_list_only(spark):
    p = parse_phase_lines(lines_df(spark, "0;5;5;1;1;-1;0"))
    assert one(A.total_idle_duration(p))["total_duration"] == 5
    assert {r["job"]: r["total_duration"] for r in A.job_totals(p).collect()} == {"-1": 5}


def test_header_repeats_extra_fields_and_trailing_commas(spark):
    # The same trace with a header mid-file, an eighth field and CRLF endings.
    body = TRACE.split("\n")
    dirty = "\n".join(body[:5] + ["start;end;duration;patterns;npatterns;jobs;njobs;node"] + [
        line + ";node7\r" for line in body[5:]
    ])
    p = parse_phase_lines(lines_df(spark, dirty))
    assert stats_tuple(one(A.active_duration_stats(p))) == (8, 48.75, 10, 110, 30, 50, 70)
    q = parse_phase_lines(lines_df(spark, "0;5;5;1;1;a,b,,;2"))
    assert one(q)["jobs"] == ["a", "b"]


def test_bad_lines_and_reasons(spark):
    # Made-up malformed lines, one per reason.
    text = "\n".join(["", "0;5;5", "0;5;x;1;1;a;1", "0;5;12,5;1;1;a;1", "0;5;5;1;one;a;1", "0;5;5;1;1;a;1"])
    reasons = sorted(r["reason"] for r in bad_lines(lines_df(spark, text)).collect())
    assert reasons == ["blank", "count", "duration", "duration", "short"]
    assert parse_phase_lines(lines_df(spark, text)).count() == 1


def test_leading_zero_ids(spark):
    p = parse_phase_lines(lines_df(spark, "0;5;5;07;1;a;1\n5;9;4;7;1;a;1"))
    assert [r["pattern"] for r in A.single_pattern_duration_stats(p).collect()] == [7]
    assert sorted(r["pattern"] for r in A.single_pattern_share(p).collect()) == ["07", "7"]


def test_zero_total_share_is_null(spark):
    p = parse_phase_lines(lines_df(spark, "0;0;0;1;1;a;1"))
    assert one(A.single_pattern_share(p))["pct"] is None


def test_top_k_ties_and_distinct_scores(spark):
    from phasewise.operators.ranking import top_k, top_k_distinct

    df = spark.createDataFrame([(chr(ord("a") + i), 1.0) for i in range(12)], "job string, s double")
    assert [r["job"] for r in top_k(df, "s", "job").orderBy("rank").collect()] == list("abcdefghij")
    assert [r["job"] for r in top_k_distinct(df, "s", "job").collect()] == ["a"]


def test_time_slots_plan_has_no_shuffle(phases):
    plan = A.pattern_time_slots(phases)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_no_python_in_plans(phases):
    for r in REPORTS:
        plan = r.analysis(phases)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, r.name


def test_busy_periods_with_tied_rows(spark):
    from phasewise.plans.phase_table import busy_periods_of

    # Two distinct rows tied in (start, end) right after a gap, then a touching row.
    rows = [
        (1, "100", "200", 100.0, ["1"], 1, ["a"], 1),
        (1, "300", "400", 100.0, ["1"], 1, ["a"], 1),
        (1, "300", "400", None, ["1"], 1, ["a"], 1),
        (1, "400", "450", 50.0, ["1"], 1, ["b"], 1),
    ]
    schema = (
        "trace_id bigint, phase_start string, phase_end string, duration double, "
        "patterns array<string>, npatterns int, jobs array<string>, njobs int"
    )
    for parts in (1, 3):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        got = sorted((r["period_start"], r["period_end"], r["phases"]) for r in busy_periods_of(df).collect())
        assert got == [(100, 200, 1), (300, 450, 3)]


def test_run_analysis_one_report(spark, tmp_path):
    from phasewise.plans.trace_reports import run_analysis

    out = run_analysis(spark, "total_idle_duration", lines_df(spark, TRACE), str(tmp_path / "idle"))
    assert read_part(out) == ["Duree total des phases idle : 100.0"]
    with pytest.raises(ValueError):
        run_analysis(spark, "no_such_report", lines_df(spark, TRACE), str(tmp_path / "x"))


def test_read_phases_from_text(spark, tmp_path):
    from phasewise.sources.lines import read_phases

    path = tmp_path / "trace.csv"
    path.write_text(TRACE + "\n")
    assert stats_tuple(one(A.active_duration_stats(read_phases(spark, str(path))))) == (8, 48.75, 10, 110, 30, 50, 70)


@pytest.mark.parametrize("chunk", [1, 7, 10**15])
def test_chunk_width_does_not_change_interval_results(spark, odd_dir, chunk):
    from phasewise.plans import phase_table as P

    phases = spark.read.parquet(os.path.join(odd_dir, "phases.parquet"))
    reference = {
        "gaps": sorted(tuple(r) for r in P.trace_continuity_check_of(phases, 600_000_000).collect()),
        "periods": sorted(tuple(r) for r in P.busy_periods_of(phases, 600_000_000).collect()),
        "transitions": sorted(tuple(r) for r in P.pattern_transitions_of(phases, 600_000_000).collect()),
    }
    assert sorted(tuple(r) for r in P.trace_continuity_check_of(phases, chunk).collect()) == reference["gaps"]
    assert sorted(tuple(r) for r in P.busy_periods_of(phases, chunk).collect()) == reference["periods"]
    assert sorted(tuple(r) for r in P.pattern_transitions_of(phases, chunk).collect()) == reference["transitions"]


def test_command_line_reports(spark, tmp_path):
    from phasewise.__main__ import main

    trace = tmp_path / "trace.csv"
    # The trace again, with Windows line ends.
    trace.write_text(TRACE.replace("\n", "\r\n") + "\r\n")
    out = tmp_path / "reports"
    assert main(["reports", "--text", str(trace), "--output", str(out)]) == 0
    assert read_part(str(out / "total_idle_duration")) == ["Duree total des phases idle : 100.0"]
    single = tmp_path / "one"
    assert main(["reports", "--text", str(trace), "--output", str(single), "--only", "top_jobs"]) == 0
    assert read_part(str(single))[0] == "(102,250.0)"
