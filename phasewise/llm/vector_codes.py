"""Compress vectors to codes: one entry of a small codebook for each part of a vector.

Vectors are cut into equal parts, and each place has a codebook of its own, which rounds
of assigning parts to their nearest entry and averaging improve. Vectors hold whole
numbers and all distances are exact.

Parts are kept in metric trees, one for each tile of vectors and place. A tree is built
from the middle out: anchors, each the point farthest from the others so far, take the
points nearer to them than to any other; an anchor's points are divided in the same way
below, and the anchors' balls are joined in pairs above, the tightest first. Every ball
holds the number and the sum of its points. Going down a tree, a ball inherits the
entries still possible in the ball above and drops those that are farther than the best
one from every point of it. A ball left with one entry belongs to it as a whole, and its
sum counts without a look at its points.

Rules: vectors of another length than the most frequent take no part; of entries as near,
the first wins; entries that no part is nearest to stay as they are; with fewer vectors
than entries the codebooks are shorter; no vectors give no rows. Numbers up to about
a million keep distances exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phasewise.llm.scratch import stored
from phasewise.llm.tiles import equally_long, matrix, tiled, usable
from phasewise.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# A ball of so few points is not divided.
LEAF_POINTS = 64


def anchor_owners(points: np.ndarray, most: int) -> np.ndarray:
    """Divide ``points`` among at most ``most`` anchors: the number of each point's nearest anchor."""
    owner, anchors = np.zeros(len(points), np.int64), [0]
    far = np.linalg.norm(points - points[0], axis=1)
    while len(anchors) < most:
        new = int(np.argmax(far))
        if not far[new]:
            break
        # A point within half the way from its anchor to the new one stays.
        gaps = np.linalg.norm(points[anchors] - points[new], axis=1)
        near = np.flatnonzero(far > gaps[owner] * 0.499999)
        away = np.linalg.norm(points[near] - points[new], axis=1)
        won = away < far[near]
        owner[near[won]], far[near[won]] = len(anchors), away[won]
        anchors.append(new)
    return owner


class BallTree:
    """A metric tree of points; balls are numbered with those inside them first."""

    def __init__(self, points: np.ndarray):
        self.centres, self.radii, self.sums, self.spans, self.inner = [], [], [], [], []
        self.order: list[np.ndarray] = []
        self.size = 0
        self.root = self._build(points, np.arange(len(points)))
        self.order = np.concatenate(self.order)
        self.points = points[self.order]
        self._measure()

    def _ball(self, start: int, inner: tuple[int, int] | None) -> int:
        self.spans.append((start, self.size))
        self.inner.append(inner)
        return len(self.spans) - 1

    def _build(self, points: np.ndarray, own: np.ndarray) -> int:
        owner = anchor_owners(points[own], int(np.sqrt(len(own))) + 1) if len(own) > LEAF_POINTS else np.zeros(len(own), np.int64)
        if not owner.any():
            self.order.append(own)
            self.size += len(own)
            return self._ball(self.size - len(own), None)
        groups = [own[owner == k] for k in range(owner.max() + 1)]
        return self._join(points, [g for g in groups if len(g)])

    def _join(self, points: np.ndarray, groups: list[np.ndarray]) -> int:
        """Join the groups' balls in pairs, the tightest first, and number them from below."""
        counts = np.array([len(g) for g in groups], np.float64)
        centres = np.array([points[g].mean(axis=0) for g in groups])
        radii = np.array([np.linalg.norm(points[g] - c, axis=1).max() for g, c in zip(groups, centres)])
        trees: list = [*groups]
        width = np.full((len(groups), len(groups)), np.inf)

        def measure(k: int) -> None:
            # A joint ball's centre lies between both, nearer to the one of more points.
            gap = np.linalg.norm(centres - centres[k], axis=1)
            share = counts / (counts + counts[k])
            joint = np.maximum(gap * share + radii[k], gap * (1 - share) + radii)
            joint[[k, *gone]] = np.inf
            width[k], width[:, k] = joint, joint

        gone: list[int] = []
        for k in range(len(groups)):
            measure(k)
        for _ in range(len(groups) - 1):
            a, b = np.unravel_index(np.argmin(width), width.shape)
            radii[a] = width[a, b]
            centres[a] = (centres[a] * counts[a] + centres[b] * counts[b]) / (counts[a] + counts[b])
            counts[a] += counts[b]
            trees[a], trees[b] = (trees[a], trees[b]), None
            gone.append(int(b))
            width[b], width[:, b] = np.inf, np.inf
            measure(int(a))
        return self._number(points, next(t for t in trees if t is not None))

    def _number(self, points: np.ndarray, tree) -> int:
        if isinstance(tree, np.ndarray):
            return self._build(points, tree)
        start = self.size
        return self._ball(start, (self._number(points, tree[0]), self._number(points, tree[1])))

    def _measure(self) -> None:
        before = np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, axis=0, dtype=np.int64)])
        start, stop = np.array(self.spans).T
        self.sums = before[stop] - before[start]
        self.centres = self.sums / (stop - start)[:, None]
        self.radii = np.array([np.linalg.norm(self.points[a:b] - c, axis=1).max() for (a, b), c in zip(self.spans, self.centres)])

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest of ``entries`` to each point in :attr:`order`, and the number and sum of each entry's points."""
        codes = np.empty(len(self.points), np.int64)
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        exact = entries.astype(np.float64)
        squares = (exact * exact).sum(axis=1)
        between = np.sqrt(np.maximum(squares[:, None] + squares - 2 * exact @ exact.T, 0))
        # Of equal entries only the first can be nearest.
        open_balls = [(self.root, np.sort(np.unique(entries, axis=0, return_index=True)[1]))]
        while open_balls:
            ball, left = open_balls.pop()
            away = ((exact[left] - self.centres[ball]) ** 2).sum(axis=1)
            best = int(np.argmin(away))
            # An entry is dropped if the whole ball lies on the best one's side of the middle
            # between both; the margin covers rounding.
            reach = 2 * self.radii[ball] * between[left[best], left]
            left = left[away - away[best] <= reach + 1e-9 * (away + reach + 1)]
            start, stop = self.spans[ball]
            if len(left) == 1:
                codes[start:stop] = left[0]
                counts[left[0]] += stop - start
                sums[left[0]] += self.sums[ball]
            elif self.inner[ball]:
                open_balls += [(inner, left) for inner in self.inner[ball]]
            else:
                points = self.points[start:stop]
                own = left[np.argmin(squares[left] - 2.0 * points @ exact[left].T, axis=1)]
                codes[start:stop] = own
                counts += np.bincount(own, minlength=len(entries))
                np.add.at(sums, own, points)
        return codes, counts, sums


def _parts(width: int) -> list[slice]:
    """The places of each part of a vector; of parts that cannot be equal, the first are longer."""
    return [slice(int(p[0]), int(p[-1]) + 1) for p in np.array_split(np.arange(width), min(PARTS, width))]


def ball_trees(vectors: DataFrame) -> DataFrame:
    """Gather ``vectors`` (``vector`` and any other columns) into tiles with their trees, written once."""
    others = [c for c in vectors.columns if c != "vector"]
    order = F.struct(*others, "vector")
    tiles = tiled(vectors.withColumn("_order", F.xxhash64(order)), [], "_order")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items in batch.column("items"):
                points = matrix(items, "vector").astype(np.int64)
                trees = [pickle.dumps(BallTree(points[:, part])) for part in _parts(points.shape[1])]
                kept = pa.StructArray.from_arrays([items.values.field(c) for c in others], others)
                rows = pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept)
                yield pa.record_batch([rows, pa.array([trees], pa.list_(pa.binary()))], ["rows", "trees"])

    types = vectors.select(F.array(F.struct(*others)).alias("rows")).schema["rows"].dataType.simpleString()
    tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    return stored(tiles.repartition(tasks, "tile").select("items").mapInArrow(build, f"rows {types}, trees array<binary>"), "ball-trees")


def improved(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One round: each entry becomes the mean, rounded down, of the parts nearest to it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        sums = [np.zeros(book.shape, np.int64) for book in codebooks]
        for batch in batches:
            for tile in batch.column("trees"):
                for k, tree in enumerate(tile):
                    _, n, total = pickle.loads(tree.as_py()).nearest(codebooks[k])
                    counts[k] += n
                    sums[k] += total
        for k, n in enumerate(counts):
            some = np.flatnonzero(n)
            columns = [pa.array([k] * len(some), pa.int64()), pa.array(some), pa.array(n[some]), pa.array(list(sums[k][some]), pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["part", "entry", "n", "sums"])

    found = trees.select("trees").mapInArrow(count, "part long, entry long, n long, sums array<long>")
    width = max(book.shape[1] for book in codebooks)
    totals = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)])
    books = [book.copy() for book in codebooks]
    # One row for each entry, whatever the number of vectors.
    for part, entry, n, sums in found.groupBy("part", "entry").agg(F.sum("n"), totals).collect():
        books[part][entry] = np.array(sums[: books[part].shape[1]], np.int64) // n
    return books


def vector_codes(vectors: DataFrame, order: str = "vec_id") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (``vector`` of whole numbers and any other columns), and the codebooks.

    The codebooks start as the parts of the first vectors by ``order``. The codes come
    with the other columns: ``code``, two hexadecimal digits a part, and ``error``, the
    squared distance of the vector from what its code stands for.
    """
    vectors = equally_long(vectors)
    first = np.array([r["vector"] for r in vectors.orderBy(order, "vector").limit(ENTRIES).select("vector").collect()], np.int64)
    others = vectors.drop("vector")
    names = others.columns
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema], "code string, error long"])
    if not first.size:
        return vectors.sparkSession.createDataFrame([], schema), []
    codebooks = [first[:, part] for part in _parts(first.shape[1])]
    trees = ball_trees(vectors)
    for _ in range(ROUNDS):
        codebooks = improved(trees, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, tile in zip(batch.column("rows"), batch.column("trees")):
                error = np.zeros(len(rows), np.int64)
                codes = np.empty((len(rows), len(codebooks)), np.uint8)
                for k, packed in enumerate(tile):
                    tree = pickle.loads(packed.as_py())
                    own = tree.nearest(codebooks[k])[0]
                    codes[tree.order, k] = own
                    error[tree.order] += ((tree.points - codebooks[k][own]) ** 2).sum(axis=1)
                text = pa.array([code.tobytes().hex() for code in codes], pa.string())
                kept = [rows.values.field(c) for c in names]
                yield pa.record_batch([*kept, text, pa.array(error)], [*names, "code", "error"])

    return trees.mapInArrow(encode, schema), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings``, in units of 1/1024 rounded down, with the error of each and of its label."""
    rows = read_table(spark, data_dir, "embeddings").where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    codes, codebooks = vector_codes(rows.select("vec_id", "label", whole.alias("vector")))
    codes = stored(codes, "vector-codes")
    of_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    each = codes.join(of_label, F.col("label").eqNullSafe(F.col("_label")))
    return each.select("vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))
