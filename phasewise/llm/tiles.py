"""Vectors gathered into tiles: rows that each hold a few thousand vectors as arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 2048


def usable(vector: str) -> Column:
    """Whether column ``vector`` is not null or empty and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def equally_long(rows: DataFrame) -> DataFrame:
    """The ``rows`` whose ``vector`` has the most frequent length; of lengths as frequent, the greatest."""
    lengths = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (most["n"] if most else 0))


def tiled(rows: DataFrame, keys: Sequence[str], order: str, rows_per_tile: int = TILE_ROWS) -> DataFrame:
    """Gather ``rows`` into tiles (``keys``, ``tile``, ``tiles``, ``items``) of one value of ``keys`` each.

    A row's tile comes from a hash of ``order``, the number of tiles from the
    count of rows, so tiles stay near ``rows_per_tile`` however many rows a key has.
    """
    tiles = F.ceil(F.count(F.lit(1)) / rows_per_tile).cast("int").alias("tiles")
    if keys:
        dealt = rows.join(rows.groupBy(*keys).agg(tiles), list(keys))
    else:
        dealt = rows.withColumn("tiles", F.lit(rows.agg(tiles).first()["tiles"]))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64(order), F.col("tiles")).cast("int"))
    items = F.collect_list(F.struct(*[c for c in rows.columns if c not in keys])).alias("items")
    return dealt.groupBy(*keys, "tile", "tiles").agg(items)


def column(items: pa.Scalar, name: str) -> np.ndarray:
    """Column ``name`` of one tile."""
    return items.values.field(name).to_numpy(zero_copy_only=False)


def matrix(items: pa.Scalar, name: str) -> np.ndarray:
    """Column ``name`` of one tile, whose vectors are equally long, as a matrix of doubles."""
    lists = items.values.field(name)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
