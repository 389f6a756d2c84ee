"""Whiten vectors: rotate and scale them so that their components are uncorrelated.

Equal vectors are grouped and counted. The covariance comes from the distinct vectors,
each weighted by its count (or by one, to fit without regard to copies): partial
products of centred vectors are made in each task and added up by rows, so only one
matrix of the vectors' length squared reaches the driver. Its eigenvectors are the
components, the greatest variance first. Each distinct vector is whitened once, and the
result joined back to its copies.

Vectors hold whole numbers, so their sums are exact and the mean is subtracted before
anything is multiplied: a large common offset costs no precision.

Rules: null vectors take no part, nor do those of another length than the most frequent;
components without variance are left out, so equal vectors have none; no vectors give
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.llm.scratch import stored
from phasewise.llm.tiles import equally_long, usable
from phasewise.sources.tables import read_table

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
# Variance below this share of the whole is rounding.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: number and sums of the vectors, and the components with their variances."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """The distinct ``vector`` values with the number of ``copies`` and a key (``h``, ``g``), written once."""
    counts = equally_long(vectors).groupBy("vector").agg(F.count(F.lit(1)).alias("copies"))
    return stored(counts.select("vector", "copies", *_key("vector")), "distinct-vectors")


def _key(vector: str) -> list[Column]:
    return [F.xxhash64(vector).alias("h"), F.xxhash64(F.lit(1), vector).alias("g")]


def _rows(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def covariance(rows: DataFrame, column: str, mean: np.ndarray) -> np.ndarray:
    """The covariance of list ``column``, weighted by ``copies``, with their sum as divisor."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((len(mean), len(mean))), 0
        for batch in batches:
            centred, copies = _rows(batch.column(column)) - mean, batch.column("copies").to_numpy()
            total += (centred * copies[:, None]).T @ centred
            n += int(copies.sum())
        if n:
            names = ["row", "n", "products"]
            yield pa.record_batch([pa.array(np.arange(len(mean))), pa.array([n] * len(mean)), pa.array(list(total))], names)

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": [key[0]], "n": [parts["n"].sum()], "products": [np.sum(list(parts["products"]), axis=0)]})

    schema = "row long, n long, products array<double>"
    parts = rows.select(column, "copies").mapInArrow(products, schema)
    found = parts.groupBy("row").applyInPandas(add, schema).orderBy("row").collect()
    return np.array([np.array(r["products"]) / r["n"] for r in found]).reshape(len(mean), len(mean))


def fit_whitening(distinct: DataFrame, count_copies: bool = True) -> Whitening:
    """Fit a whitening to :func:`distinct_vectors`; without ``count_copies`` each counts once."""
    weighted = distinct if count_copies else distinct.withColumn("copies", F.lit(1).cast("long"))
    n = weighted.agg(F.sum("copies")).first()[0] or 0
    each = weighted.select("copies", F.posexplode("vector").alias("place", "x"))
    sums = [r[1] for r in each.groupBy("place").agg(F.sum(F.col("x") * F.col("copies"))).orderBy("place").collect()]
    if not sums:
        return Whitening(n, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    spread = covariance(weighted, "vector", np.array(sums) / n)
    variances, axes = np.linalg.eigh(spread)
    total = float(np.trace(spread))
    some = variances[::-1] > LEAST_SHARE * total
    return Whitening(n, sums, axes[:, ::-1][:, some], variances[::-1][some], total)


def whiten(distinct: DataFrame, fit: Whitening, most: int = COMPONENTS) -> DataFrame:
    """Add ``whitened`` to :func:`distinct_vectors`: the first ``most`` components of each, written once."""
    mean = np.array(fit.sums) / max(fit.n, 1)
    scaled = fit.axes[:, :most] / np.sqrt(fit.variances[:most])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                out = (_rows(batch.column("vector")) - mean) @ scaled
                offsets = pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32())
                whitened = pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))
                yield pa.record_batch([*batch.columns, whitened], [*batch.schema.names, "whitened"])

    schema = "vector array<long>, copies long, h long, g long, whitened array<double>"
    return stored(distinct.select("vector", "copies", "h", "g").mapInArrow(project, schema), "whitened-vectors")


def identity_error(whitened: DataFrame, width: int) -> float:
    """How far, at most, an entry of the whitened vectors' covariance is from that of the identity."""
    if not width:
        return 0.0
    sums = whitened.select("copies", F.posexplode("whitened").alias("place", "x")).groupBy("place")
    sums = sums.agg((F.sum(F.col("x") * F.col("copies")) / F.sum("copies")).alias("mean")).orderBy("place").collect()
    return float(np.abs(covariance(whitened, "whitened", np.array([r["mean"] for r in sums])) - np.eye(width)).max())


def squared_deviation(vector: str, fit: Whitening) -> Column:
    """The exact sum over dimensions of ``(n * x - sum)`` squared; null where no long holds it."""
    apart = F.zip_with(vector, F.array(*[F.lit(s).cast("long") for s in fit.sums]), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fit.n)), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every row of ``embeddings``, with measures of the fit.

    Vectors count in units of 1/64, rounded down, and are moved by :data:`OFFSET`.
    """
    rows = read_table(spark, data_dir, "embeddings").where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE) + OFFSET)
    rows = rows.select("vec_id", whole.alias("vector"))
    distinct = distinct_vectors(rows)
    fit = fit_whitening(distinct)
    white = whiten(distinct, fit)
    width = min(COMPONENTS, len(fit.variances))
    error = identity_error(white, width)
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances[:width]]).cast("array<double>")
    known = white.select("h", "g", squared_deviation("vector", fit).alias("deviation"), "whitened")
    each = rows.select("vec_id", *_key("vector")).join(known, ["h", "g"])
    each = each.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
