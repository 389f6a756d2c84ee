"""Find near-equal vectors of one label by their cosine.

Vectors are compared in tiles. Each is scaled to length 1 and rounded to 8-bit
integers, and the length of what rounding dropped is kept. The integer product
of two tiles is exact, and with both lengths it bounds every cosine from either
side: a pair is linked or dismissed at once, and only pairs whose bounds enclose
the threshold are computed anew in double precision.

Equal vectors are compared once and count as often as they occur. A tile pair
returns each vector's number of links and a spanning forest of the links, never
the links themselves.

Rules: a vector that is null, empty, zero or holds a null or non-finite number,
or has no label, links with nothing and stands for itself; vectors of different
lengths do not link; no vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.llm.scratch import stored
from phasewise.llm.tiles import column, matrix, tiled, usable
from phasewise.operators.components import components
from phasewise.sources.tables import read_table

LEAST_COSINE = 0.93
# Pairs computed anew at a time.
EXACT_PAIRS = 100_000


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers of unit vectors, the size of one step, and the length of the error."""
    step = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / step[:, None])
    return whole, step, np.linalg.norm(unit - whole * step[:, None], axis=1)


def linked(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of ``least`` or more."""
    a, b = (v / np.abs(v).max(axis=1, keepdims=True) for v in (a, b))
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
    (qa, sa, ea), (qb, sb, eb) = _quantised(a), _quantised(b)
    # Sums of products of 8-bit integers are exact in single precision up to 2**24.
    kind = np.float32 if a.shape[1] * 127**2 < 2**24 else np.float64
    cosine = (qa.astype(kind) @ qb.astype(kind).T) * sa[:, None].astype(kind) * sb.astype(kind)
    # a.b - a'.b' = (a - a').b + a'.(b - b'), with |b| = 1 and |a'| <= 1 + |a - a'|;
    # the last term covers the rounding of the scaled product.
    error = (ea[:, None] + (1 + ea)[:, None] * eb + 1e-5).astype(kind)
    links = cosine - error >= least
    i, j = np.nonzero((cosine + error >= least) & ~links)
    for k in range(0, len(i), EXACT_PAIRS):
        p, q = i[k : k + EXACT_PAIRS], j[k : k + EXACT_PAIRS]
        links[p, q] = np.einsum("ij,ij->i", a[p], b[q]) >= least
    return links


def forest(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between ids that connect what ``links`` connects: each id with the least of its component."""
    open_rows, found = links.any(axis=1), []
    while open_rows.any():
        reached = np.zeros(len(rows), bool)
        reached[np.argmax(open_rows)] = True
        new, over = reached.copy(), np.zeros(len(columns), bool)
        while new.any():
            across = links[new].any(axis=0) & ~over
            over |= across
            new = links[:, across].any(axis=1) & ~reached
            reached |= new
        open_rows &= ~reached
        ids = np.concatenate([rows[reached], columns[over]])
        found.append((ids, np.full(len(ids), ids.min())))
    if not found:
        return rows[:0], rows[:0]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def vector_duplicates(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): its links, component and whether it is kept."""
    rows = vectors.select("vec_id", "embedding", "label")
    good = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    same = rows.where(good).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    same = stored(same, "distinct-vectors")
    tiles = stored(tiled(same.withColumn("width", F.size("embedding")), ["label", "width"], "id"), "vector-tiles")
    others = tiles.withColumn("other", F.explode(F.sequence("tile", F.col("tiles") - 1))).drop("tiles")
    partners = tiles.select("label", "width", F.col("tile").alias("other"), F.col("items").alias("partners"))
    pairs = others.join(partners, ["label", "width", "other"]).select("tile", "other", "items", "partners")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                tile, other, a, b = (batch.column(i)[k] for i in range(4))
                ids, copies = column(a, "id"), column(a, "copies")
                other_ids, other_copies = column(b, "id"), column(b, "copies")
                links = linked(matrix(a, "embedding"), matrix(b, "embedding"), least)
                if tile == other:
                    np.fill_diagonal(links, False)
                member, root = forest(links, ids, other_ids)
                counts = [links @ other_copies] + ([] if tile == other else [copies @ links])
                counted = [ids] + ([] if tile == other else [other_ids])
                n = np.concatenate([*counts, np.zeros(len(member), np.int64)])
                every, roots = np.concatenate([*counted, member]), np.concatenate([*counted, root])
                some = (n > 0) | (every != roots)
                yield pa.record_batch([pa.array(x[some].astype(np.int64)) for x in (every, roots, n)], ["id", "root", "n"])

    found = stored(pairs.repartition("tile", "other", F.xxhash64("items")).mapInArrow(compare, "id long, root long, n long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    parts = components(found.select("id", "root"))
    known = same.join(counts, "id", "left").join(parts, "id", "left").select(
        F.col("label").alias("_label"),
        F.col("embedding").alias("_embedding"),
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    each = rows.join(known, good & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
    component = F.coalesce("component_id", "vec_id")
    return each.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal vectors of ``embeddings`` with the same label."""
    return vector_duplicates(read_table(spark, data_dir, "embeddings"))
