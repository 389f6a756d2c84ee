"""k-means from several starts at once: every round reads the points a single time for all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A start is stable when none of its centres moves further than this.
STABLE = 1e-4
BATCH_ROWS = 8192


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Points, weights and hashes, some thousand rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), BATCH_ROWS):
            part = batch.slice(at, BATCH_ROWS)
            x = part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
            yield x, part.column("weight").to_numpy(), part.column("h").to_numpy().view(np.uint64)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of points to the centres of each start: (point, start, centre)."""
    flat = centres.reshape(-1, centres.shape[-1])
    apart = (x * x).sum(axis=1)[:, None] - 2 * (x @ flat.T) + (flat * flat).sum(axis=1)
    return np.maximum(apart, 0).reshape(len(x), *centres.shape[:2])


def _draw(centres: np.ndarray | None, starts: int, salt: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Draws a point for each start with a chance of its weight times its squared distance to the nearest centre.

    The point with the least ``-log(u) / chance`` is such a draw, whatever task it is in.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, weight, h in _points(batches):
            near = np.ones((len(x), starts)) if centres is None else _distances(x, centres).min(axis=2)
            seeds = np.arange(1, starts + 1, dtype=np.uint64) + np.uint64(1000 * salt)
            mixed = (h[:, None] ^ (seeds * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            u = ((mixed >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
            # Points that are centres already, up to rounding, are drawn last.
            late = -np.log(u) / (weight[:, None] * np.maximum(near, 1e-15))
            first = late.argmin(axis=0)
            yield pa.record_batch([pa.array(np.arange(starts, dtype=np.int32)), pa.array(late[first, np.arange(starts)]), pa.array(list(x[first]))], ["start", "late", "x"])

    return draw


def _sums(centres: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums up, for each centre of each start, the points nearest to it, their weights and squared distances."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, kinds, size = centres.shape
        total = np.zeros((starts, kinds, size + 2))
        for x, weight, _ in _points(batches):
            apart = _distances(x, centres)
            nearest = apart.argmin(axis=2)
            for s in range(starts):
                own = (nearest[:, s, None] == np.arange(kinds)) * weight[:, None]
                total[s, :, :size] += own.T @ x
                total[s, :, size] += own.sum(axis=0)
                total[s, :, size + 1] += (own * apart[:, s]).sum(axis=0)
        yield pa.record_batch([pa.array([total.ravel()])], ["sums"])

    return sums


def best_centres(points: DataFrame, kinds: int, starts: int, most_rounds: int) -> np.ndarray:
    """The ``kinds`` centres with the least sum of squared distances among ``starts`` k-means runs.

    ``points`` (``x``, a list of numbers, and ``weight``) are at least one. Centres are
    drawn far apart at first (k-means++) and moved until they are stable. Only the sums
    of each task, whose size does not depend on the points, reach the driver.
    """
    points = points.withColumn("h", F.xxhash64("x")).persist()
    try:
        centres = None
        for n in range(kinds):
            drawn = points.mapInArrow(_draw(centres, starts, n), "start int, late double, x array<double>")
            drawn = drawn.groupBy("start").agg(F.min_by("x", "late").alias("x")).orderBy("start").collect()
            new = np.array([r.x for r in drawn])[:, None]
            centres = new if centres is None else np.concatenate([centres, new], axis=1)
        cost, moving = np.full(starts, np.inf), np.arange(starts)
        for _ in range(most_rounds):
            parts = points.mapInArrow(_sums(centres[moving]), "sums array<double>").collect()
            total = np.sum([r.sums for r in parts], axis=0).reshape(len(moving), kinds, -1)
            cost[moving] = total[:, :, -1].sum(axis=1)
            weight = total[:, :, -2:-1]
            moved = np.where(weight > 0, total[:, :, :-2] / np.maximum(weight, 1e-300), centres[moving])
            far = np.sqrt(((moved - centres[moving]) ** 2).sum(axis=2)).max(axis=1)
            centres[moving] = moved
            moving = moving[far > STABLE]
            if not len(moving):
                break
    finally:
        points.unpersist()
    return centres[cost.argmin()]
