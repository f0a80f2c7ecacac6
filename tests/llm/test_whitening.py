"""Whitening against a direct computation with numpy."""

import math

import numpy as np
import pytest

from cabweather.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, copies int, weight int"


def made_up():
    """Made-up vectors with copies, a hot vector and unusable rows."""
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(60, 6)) @ draw.normal(size=(6, 6)) + 2).round(3).tolist()
    vectors += [vectors[0]] * 30 + vectors[5:9]
    unusable = [None, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, []]
    return [(i, v, 0, "clash", 7, 9) for i, v in enumerate(vectors + unusable)] + [(None, vectors[1], 0, "", 0, 0)]


def expected(rows, weighted):
    x = [tuple(math.floor(256 * float(np.float32(c))) for c in v) for _, v, *_ in rows
         if v and all(c is not None and math.isfinite(c) for c in v)]
    fitted = x if weighted else sorted(set(x))
    a, n = np.array(fitted, float), len(fitted)
    sums = [sum(column) for column in zip(*fitted)]
    centred = a - a.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return {v: (n, sum((n * c - s) ** 2 for c, s in zip(v, sums)),
                (np.array(v) - a.mean(0)) @ axes / np.sqrt(values), values / values.sum()) for v in x}


@pytest.mark.parametrize("weighted", [False, True])
def test_whitening_matches_numpy(spark, weighted):
    rows = made_up()
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), weighted=weighted).collect()
    want = expected(rows, weighted)
    vectors = {i: v for i, v, *_ in rows}
    assert sorted(str(r.vec_id) for r in found) == sorted(str(i) for i, *_ in rows if i is None or i < 94)
    signs = None
    for r in found:
        n, deviation, white, explained = want[tuple(math.floor(256 * float(np.float32(c))) for c in vectors[r.vec_id])]
        assert (r.n, int(r.deviation)) == (n, deviation)
        signs = np.sign(np.array(r.whitened) * white[:4]) if signs is None else signs
        np.testing.assert_allclose(np.array(r.whitened) * signs, white[:4], atol=1e-9)
        np.testing.assert_allclose(r.explained, explained[:4], rtol=1e-9)
        assert r.identity_error < 1e-9


def test_whitening_of_few_or_no_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0], 0, "", 0, 0) for i in range(3)], SCHEMA)).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in same] == [(1, 0, [])] * 3
    mixed = [(0, [1.0], 0, "", 0, 0), (1, [3.0], 0, "", 0, 0), (2, [0.0, 5.0], 0, "", 0, 0), (3, [1.0, 5.0], 0, "", 0, 0)]
    found = {r.vec_id: r.whitened for r in whiten(spark.createDataFrame(mixed, SCHEMA)).collect()}
    assert found == {0: [-1.0], 1: [1.0], 2: [-1.0], 3: [1.0]}
