"""Analyses over several phases: reference SQL, and plain searches where SQL cannot state them."""

import os
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from phasewise.plans import usage
from phasewise.plans.usage_sql import USAGE_SQL

PHASES = "trace_id long, phase_start string, phase_end string, duration double, patterns array<string>, npatterns int, jobs array<string>, njobs int"
TRACES = "trace_id long, cluster string"


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(USAGE_SQL))
def test_matches_reference_sql(spark, folder, name):
    assert_same(getattr(usage, name)(spark, folder), folder, USAGE_SQL[name])


def test_frequent_sets_equal_counting_every_combination(spark, folder):
    lists = [set(p) for p in pq.read_table(os.path.join(folder, "phases.parquet"), columns=["patterns"])["patterns"].to_pylist() if p != ["-1"]]
    counts = {}
    for ids in lists:
        for size in range(2, len(ids) + 1):
            for found in combinations(sorted(ids), size):
                counts[found] = counts.get(found, 0) + 1
    expected = {k: (n, n / len(lists) * 100) for k, n in counts.items() if n * 100 >= len(lists)}
    found = {tuple(r.patterns): (r.phases, r.pct) for r in usage.frequent_pattern_sets(spark, folder).collect()}
    assert found == expected and len(found) > 5


def test_no_patterned_phase_gives_no_sets(spark):
    rows = spark.createDataFrame([(1, "0", "1", 1.0, ["-1"], 0, ["7"], 1)], PHASES)
    assert usage.frequent_pattern_sets_of(rows).isEmpty() and usage.frequent_pattern_sets_of(rows.limit(0)).isEmpty()


def test_a_job_counts_once_across_rows_hours_and_midnight(spark):
    day = 86_400_000_000
    runs = [("a", day - 5, day + 5), ("a", day - 5, day + 5), ("a", day, day + 3), ("b", day + 4, day + 9), ("b", day + 9, day + 10), ("c", day + 20, day + 20)]
    rows = [(i % 2, str(s), str(e), None, ["-1"], 0, [job, job], 1) for i, (job, s, e) in enumerate(runs)]
    rows.append((9, "0", "7", None, ["-1"], 0, ["x"], 1))
    traces = spark.createDataFrame([(0, " Main"), (1, "main")], TRACES)
    found = usage.cluster_peak_jobs_of(spark.createDataFrame(rows, PHASES), traces).collect()
    assert sorted((r.cluster or "", str(r.day), r.peak_jobs, r.busy_duration) for r in found) == [
        ("", "1970-01-01", 1, 7), ("main", "1970-01-01", 1, 5), ("main", "1970-01-02", 2, 10)
    ]


def test_a_sequence_needs_patterns(spark):
    rows = spark.createDataFrame([], PHASES)
    with pytest.raises(ValueError):
        usage.pattern_sequence_slots_of(rows, first=[])
    assert usage.pattern_sequence_slots_of(rows).isEmpty()


def test_range_quantiles_are_within_their_error(spark, folder):
    sql = r"""SELECT lower(trim(t.cluster)), CAST(floor(CAST(phase_start AS BIGINT) / 86400000000) AS INTEGER), duration
    FROM phases p LEFT JOIN traces t USING (trace_id)
    WHERE jobs <> ['-1'] AND duration IS NOT NULL AND isfinite(duration) AND regexp_full_match(phase_start, '[+-]?[0-9]+')"""
    days = {}
    for cluster, day, duration in duck(folder, sql)[1]:
        days.setdefault((cluster, day), []).append(duration)
    found = usage.duration_quantiles_for_dates(spark, folder).withColumn("d", F.unix_date("day")).collect()
    assert len(found) == 3 * len(days)
    for r in found:
        values = sorted(x for k in range(7) for x in days.get((r.cluster, r.d - k), []))
        place = int(r.n * r.p)
        off = min(abs(i - place) for i, x in enumerate(values) if x == r.value)
        assert r.n == len(values) and off <= 0.01 * r.n


def test_late_phases_change_only_their_days(spark, tmp_path):
    day, path = 86_400_000_000, str(tmp_path / "days")
    row = lambda d, duration: (1, str(d * day), str(d * day + 1), float(duration), ["-1"], 0, ["7"], 1)
    traces = spark.createDataFrame([(1, "a")], TRACES)
    usage.summarise_days(spark.createDataFrame([row(0, 1), row(1, 5)], PHASES), traces, path)
    for _ in range(2):
        usage.summarise_days(spark.createDataFrame([row(1, 5), row(1, 7)], PHASES), traces, path)
    found = usage.quantiles_for_ranges(spark.read.parquet(path), 1, [0.5]).orderBy("day").collect()
    assert [(r.n, r.value) for r in found] == [(1, 1.0), (2, 7.0)]
