"""Exact highest inner products by sequential reading of sorted lists.

Vectors hold integers. In each tile of candidates every dimension is a list of
the candidates sorted by their value; a query reads it from the end that adds
most to its score. All lists are read in step. What has been read of a candidate
gives a lower bound of its score with the least value of each unread list, and an
upper bound with the value at which reading stands. Once no candidate outside the
best ``k`` can still reach the ``k``-th lower bound, reading stops; candidates
that can are read to the end, which resolves their scores. No value is looked up
out of turn.

A query's best of each tile are merged by score, ties to the smaller id.

Rules: vectors that are null, empty or hold a null or non-finite number take no
part; a query never finds its own id; vectors of different lengths do not meet; a
query with fewer than ``k`` candidates gets all of them; no vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phasewise.llm.scratch import stored
from phasewise.llm.tiles import column, matrix, tiled, usable
from phasewise.sources.tables import read_table

BEST = 10
SCALE = 1024
QUERY_EVERY = 100
QUERIES_PER_TILE = 512
# Parts of the lists read between two looks at the bounds.
STEPS = 8


def best_of_tile(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best (query, id, score) of one tile for each query; ``own`` are the queries' ids.

    Ids ascend. Products and sums are integers below 2**53, so doubles hold them exactly.
    """
    n, width = rows.shape
    order = np.argsort(rows, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    sorted_rows = np.take_along_axis(rows, order, axis=0)
    up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    self_match = ids[:, None] == own
    active, found = np.arange(len(queries)), []
    for step in range(1, STEPS + 1):
        depth = -(-n * step // STEPS)
        # A positive factor reads a list from its greatest value down, a negative one from its least up.
        from_top, from_bottom = place >= n - depth, place < depth
        u, d = up[:, active], down[:, active]
        read = np.where(from_top, rows, 0) @ u + np.where(from_bottom, rows, 0) @ d
        last_up, last_down = sorted_rows[n - depth], sorted_rows[depth - 1]
        upper = read + (~from_top * last_up) @ u + (~from_bottom * last_down) @ d
        lower = read + (~from_top * sorted_rows[0]) @ u + (~from_bottom * sorted_rows[-1]) @ d
        lower[self_match[:, active]] = upper[self_match[:, active]] = -np.inf
        kth = np.partition(lower, max(0, n - k), axis=0)[max(0, n - k)]
        possible = upper >= kth
        done = (possible.sum(axis=0) <= 4 * k) | (depth >= n)
        for q in np.flatnonzero(done).tolist():
            # Reading on to the end resolves the candidates that are left.
            left = np.flatnonzero(possible[:, q] & np.isfinite(upper[:, q]))
            scores = rows[left] @ queries[active[q]]
            best = np.lexsort((ids[left], -scores))[:k]
            found.append((np.full(len(best), own[active[q]]), ids[left[best]], scores[best]))
        active = active[~done]
        if not len(active):
            break
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` highest inner products of each of ``queries`` with ``vectors`` (both ``vec_id``, ``vector`` of whole numbers)."""
    vectors, queries = (df.withColumn("width", F.size("vector")) for df in (vectors, queries))
    candidates = stored(tiled(vectors, ["width"], "vec_id"), "candidate-tiles")
    asked = stored(tiled(queries, ["width"], "vec_id", QUERIES_PER_TILE), "query-tiles")
    asked = asked.select("width", F.col("tile").alias("query_tile"), F.col("items").alias("queries"))
    meet = candidates.select("width", "tile", "items").join(asked, "width")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, wanted in zip(batch.column("items"), batch.column("queries")):
                ids = column(items, "vec_id")
                order = np.argsort(ids)
                rows, asking = matrix(items, "vector")[order], matrix(wanted, "vector")
                found = best_of_tile(asking, column(wanted, "vec_id"), rows, ids[order], k)
                yield pa.record_batch([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    spread = meet.repartition("tile", "query_tile", "width").select("items", "queries")
    found = spread.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth row of ``embeddings``, the ten others with the highest inner product.

    Components count in units of 1/1024, rounded down.
    """
    rows = read_table(spark, data_dir, "embeddings").where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = rows.select("vec_id", whole.alias("vector"))
    return top_k(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))
