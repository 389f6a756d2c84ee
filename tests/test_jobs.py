"""Phase history, and what jobs have to do with one another."""

import os

import numpy as np
import pytest
from phasewise.sources.tables import ROWS_PER_TASK, in_tasks


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _least_cost(x, kinds, runs, rng):
    """The least sum of squared distances of ``runs`` plain k-means runs with spread-out starts."""
    best = np.inf
    for _ in range(runs):
        centres = x[[rng.integers(len(x))]]
        while len(centres) < kinds:
            d = ((x[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, x[rng.choice(len(x), p=d / d.sum())]])
        before = None
        while True:
            near = ((x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)).argmin(1)
            if before is not None and (near == before).all():
                break
            before = near
            centres = np.array([x[near == k].mean(0) if (near == k).any() else centres[k] for k in range(kinds)])
        best = min(best, ((x - centres[near]) ** 2).sum())
    return best


def test_tasks_follow_the_rows_that_they_make(spark):
    few = spark.range(10).coalesce(1)
    assert in_tasks(few, 10).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert in_tasks(few, 20 * ROWS_PER_TASK + 1, "id").rdd.getNumPartitions() == 21
