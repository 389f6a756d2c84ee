"""Codebooks and codes against plain rounds over all distances."""

import numpy as np
import pytest

from phasewise.llm import vector_codes as module
from phasewise.llm.vector_codes import BallTree, vector_codes


def plain_nearest(points, entries):
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)


@pytest.mark.parametrize("spread", [0, 1, 3, 500])
def test_trees_find_the_nearest_entries(spread):
    draw = np.random.default_rng(spread)
    centres = draw.integers(-1000, 1000, (12, 5))
    points = centres[draw.integers(0, 12, 3000)] + draw.integers(-spread, spread + 1, (3000, 5))
    tree = BallTree(points)
    assert sorted(tree.order) == list(range(3000))
    entries = np.concatenate([points[:40], points[:5], points[:20] + 1])
    codes, counts, sums = tree.nearest(entries)
    assert (codes == plain_nearest(points[tree.order], entries)).all()
    assert (counts == np.bincount(codes, minlength=len(entries))).all()
    assert all((sums[k] == points[tree.order][codes == k].sum(axis=0)).all() for k in range(len(entries)))


def test_whole_balls_are_owned():
    """Groups far apart are counted by their balls' sums; a look at their points would fail."""
    draw = np.random.default_rng(1)
    centres = draw.integers(-100_000, 100_000, (20, 4))
    tree = BallTree(np.repeat(centres, 200, axis=0) + draw.integers(-3, 4, (4000, 4)))
    sums = tree.nearest(centres)[2]
    tree.points = np.full((4000, 4), np.nan)
    codes, counts, again = tree.nearest(centres)
    assert (counts == 200).all() and (again == sums).all() and len(set(codes)) == 20


def test_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(module, "ENTRIES", 16)
    draw = np.random.default_rng(2)
    vectors = draw.integers(-300, 300, (900, 8))
    vectors[500:700] = vectors[3]
    rows = [(i, v.tolist(), None if i % 3 else "a", "x") for i, v in enumerate(vectors)]
    rows += [(-1, None, None, None), (-2, [1], None, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, label string, code_of string")
    codes, books = vector_codes(table)
    parts = [vectors[:, k : k + 2] for k in range(0, 8, 2)]
    expected = []
    for part in parts:
        book = part[:16].copy()
        for _ in range(4):
            own = plain_nearest(part, book)
            for k in set(own):
                book[k] = part[own == k].sum(axis=0) // (own == k).sum()
        expected.append(book)
    assert all((a == b).all() for a, b in zip(books, expected))
    own = np.stack([plain_nearest(p, b) for p, b in zip(parts, expected)], axis=1)
    errors = sum(((p - b[own[:, k]]) ** 2).sum(axis=1) for k, (p, b) in enumerate(zip(parts, expected)))
    found = codes.orderBy("vec_id").collect()
    assert codes.columns == ["vec_id", "label", "code_of", "code", "error"] and len(found) == 900
    assert [r.code for r in found] == [bytes(o.tolist()).hex() for o in own]
    assert [r.error for r in found] == errors.tolist()


def test_no_vectors_give_no_codes(spark):
    codes, books = vector_codes(spark.createDataFrame([], "vec_id long, vector array<long>"))
    assert codes.count() == 0 and codes.columns == ["vec_id", "code", "error"] and books == []
