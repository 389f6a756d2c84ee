"""Whitened vectors against a direct computation over all rows."""

import numpy as np

from phasewise.llm.whitening import distinct_vectors, embedding_whitening, fit_whitening, identity_error, squared_deviation, whiten

VECTORS = "vec_id long, vector array<long>, copies string"


def test_whitens_like_a_direct_computation(spark):
    draw = np.random.default_rng(5)
    rows = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 50).astype(np.int64) + 10**9
    rows = np.concatenate([rows, rows[:40], rows[:1].repeat(200, axis=0)])
    table = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)] + [(-1, None, "x"), (-2, [1], "x")], VECTORS)
    distinct = distinct_vectors(table)
    fit = fit_whitening(distinct)
    white = whiten(distinct, fit, 4)
    assert fit.n == len(rows) and fit.sums == rows.sum(axis=0).tolist() and white.count() == len(np.unique(rows, axis=0))
    centred = rows - rows.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / len(rows))[::-1]
    assert np.allclose(fit.variances, values, rtol=1e-9)
    assert identity_error(white, 4) < 1e-9
    for r in white.select("vector", "whitened", squared_deviation("vector", fit).alias("d")).limit(20).collect():
        direct = (np.array(r.vector) - rows.mean(axis=0)) @ fit.axes[:, :4] / np.sqrt(values[:4])
        assert np.allclose(r.whitened, direct, atol=1e-6)
        assert r.d == sum((fit.n * x - s) ** 2 for x, s in zip(r.vector, fit.sums))


def test_copies_can_count_once(spark):
    table = spark.createDataFrame([(1, [0, 0], ""), (2, [4, 2], ""), (3, [4, 2], "")], VECTORS)
    fit = fit_whitening(distinct_vectors(table), count_copies=False)
    assert (fit.n, fit.sums, len(fit.variances)) == (2, [4, 2], 1)


def test_equal_vectors_and_empty_tables_have_no_components(spark, tmp_path):
    one = spark.createDataFrame([(1, [0.5, 0.5], 1), (2, [0.5, 0.5], 1), (3, None, 1), (4, [float("nan"), 0.0], 1)], "vec_id long, embedding array<float>, label int")
    for name, rows in (("same", one), ("none", one.limit(0))):
        rows.write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert embedding_whitening(spark, str(tmp_path / name)).count() == 0
