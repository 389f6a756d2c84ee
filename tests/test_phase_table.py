"""The analyses of the phases table agree with their reference SQL."""

import pytest

from compare import assert_same
from phasewise.plans import phase_table
from phasewise.plans.phase_table_sql import PHASE_TABLE_SQL


@pytest.mark.parametrize("name", sorted(PHASE_TABLE_SQL))
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(phase_table, name)(spark, data_dir), data_dir, PHASE_TABLE_SQL[name])


def test_written_distinct_phases_read_back(spark, odd_dir, tmp_path):
    phase_table.write_distinct_phases(spark, odd_dir, str(tmp_path / "phases"))
    assert_same(spark.read.parquet(str(tmp_path / "phases")), odd_dir, PHASE_TABLE_SQL["distinct_phases"])


def test_salted_search_path_matches(spark, odd_dir, monkeypatch):
    from phasewise.operators import search

    monkeypatch.setattr(search, "BROADCAST_SEARCHES", 0)
    assert_same(phase_table.batch_pattern_search(spark, odd_dir), odd_dir, PHASE_TABLE_SQL["batch_pattern_search"])


@pytest.mark.parametrize(
    "name",
    ["top_jobs_by_trace", "job_time_share", "pattern_share_by_trace", "distinct_jobs_by_trace",
     "idle_time_by_trace", "job_presence_span", "job_pattern_time", "pattern_pair_time"],
)
def test_keyed_aggregates_combine_before_the_shuffle(spark, sf_dir, name):
    plan = getattr(phase_table, name)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan, name
