"""Whitening and hard-negative mining against plain numpy versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import hard_negatives, vectors, whitening


@pytest.fixture(scope="module")
def points():
    """Vectors of width 6 in which one entry is constant and one repeats another; the values are invented."""
    rng = np.random.default_rng(7)
    made = rng.normal(size=(300, 6)) * [900, 300, 100, 30, 10, 0] + 1_000_000
    made[:, 4] = made[:, 1]
    return np.floor(made).astype(int)


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, []),
            (7, [3.0]), (8, [-0.5, 1e30])]
    found = vectors.usable(spark.createDataFrame(rows, "vec_id int, embedding array<float>"))
    assert sorted(r["vec_id"] for r in found.collect()) == [1, 8]
    scaled = {r["vec_id"]: r["v"] for r in found.select("vec_id", vectors.scaled("embedding", 64).alias("v")).collect()}
    assert scaled == {1: [64, 128], 8: [-32, vectors.LARGEST]}


def test_components_are_the_covariance_eigenvectors(spark, points):
    df = spark.createDataFrame([(i % 50, v.tolist(), "kept") for i, v in enumerate(points)], "vec_id int, vector array<bigint>, deviation_note string")
    model = whitening.fit(df)
    values, own = np.linalg.eigh(np.cov((points - points.mean(0)).T, bias=True))
    assert len(model.eigenvalues) == 4
    np.testing.assert_allclose(model.eigenvalues, values[::-1][:4], rtol=1e-9)
    np.testing.assert_allclose(np.abs(own[:, ::-1][:, :4].T @ model.components), np.eye(4), atol=1e-7)
    out = whitening.whiten(df, model, 3).toPandas()
    assert list(out.columns) == ["vec_id", "deviation_note", "deviation", "whitened"] and len(out) == 300
    assert sorted(out["deviation"]) == sorted((int(v) for v in ((300 * points - points.sum(0)) ** 2).sum(1)))
    made = np.array(out["whitened"].tolist())
    np.testing.assert_allclose(np.cov(made.T, bias=True), np.eye(3), atol=1e-9)
    assert whitening.identity_error(df, model, 32) < 1e-9


def test_whitening_without_rows_or_variance(spark):
    assert whitening.fit(spark.createDataFrame([], "vector array<bigint>")) is None
    same = spark.createDataFrame([([5, 5],)] * 3, "vector array<bigint>")
    model = whitening.fit(same)
    assert len(model.eigenvalues) == 0 and whitening.identity_error(same, model, 2) == 0.0
    assert [tuple(r) for r in whitening.whiten(same, model, 2).collect()] == [(0, [])] * 3


def test_deviation_beyond_64_bits_is_null(spark):
    far = [[vectors.LARGEST], [-vectors.LARGEST], [0]]
    df = spark.createDataFrame([(v,) for v in far], "vector array<bigint>")
    assert sorted(str(r["deviation"]) for r in whitening.whiten(df, whitening.fit(df), 1).collect()) == ["0", "None", "None"]


def brute_force(rows, positives, negatives, least, most):
    found = []
    for i, label, v in (r for r in rows if r[0] % 3 == 0):
        scored = sorted((-int(np.dot(v, w)), j, other) for j, other, w in rows if j != i)
        for p, partner, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, j) for n, j, other in scored if other != label and least * -p <= 100 * -n <= most * -p][:negatives]
            found += [(i, partner, rank, j, -p, -n) for rank, (n, j) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread, longest", [(1, 1), (40, 9)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, spread, longest):
    """Vectors in clusters, of lengths alike or not, with ties and one large group of equal vectors."""
    rng = np.random.default_rng(spread)
    centres = rng.integers(-60, 60, (8, 12))
    rows = [(i, int(rng.integers(0, 4)), ((centres[i % 8] + rng.integers(-spread, spread + 1, 12)) * int(rng.integers(1, longest + 1))).tolist())
            for i in range(400)]
    rows += [(i, i % 4, centres[0].tolist()) for i in range(400, 600)] + [(600, 9, [0] * 12), (603, 1, [-v for v in rows[0][2]])]
    df = spark.createDataFrame(rows, "id int, label int, vector array<int>").repartition(5)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 70)
    mined = hard_negatives.mine(df, df.where(F.col("id") % 3 == 0), 3, 4, 30, 90)
    assert mined.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, mined.collect())) == brute_force(rows, 3, 4, 30, 90)


def test_buckets_leave_out_only_what_cannot_reach_the_bound():
    rng = np.random.default_rng(3)
    made = np.floor(rng.normal(size=(500, 16)) * 40)
    made[:, 0] += 120
    anchor = made[0]
    length = float(np.sqrt(anchor @ anchor))
    unit = anchor / length
    focus = np.argsort(-np.abs(unit))[:4]
    seen = 0
    for bucket in hard_negatives.buckets(np.arange(500), np.zeros(500), made):
        for least in (anchor @ anchor * 0.5, anchor @ anchor * 0.8):
            rows = bucket.candidates(unit, length, focus, least)
            assert set(np.flatnonzero(bucket.vectors @ anchor >= least)) <= set(rows)
            seen += len(rows)
    assert seen < 500


def test_mining_without_rows_anchors_or_partners(spark):
    schema = "id bigint, label int, vector array<bigint>"
    nothing = spark.createDataFrame([], schema)
    alone = spark.createDataFrame([(0, 1, [1, 2])], schema)
    assert hard_negatives.mine(nothing, nothing).count() == 0
    assert hard_negatives.mine(alone, alone).count() == 0
    assert hard_negatives.mine(alone, nothing).count() == 0
