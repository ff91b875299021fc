"""Whitening against a full eigendecomposition of made-up vectors."""

import numpy as np
import pytest

from martforge.llm import spectral_whitening as sw

SCHEMA = "vec_id long, embedding array<float>, x string"


def expected(rows, size, components):
    kept = [(i, v) for i, v, _ in rows if v is not None and len(v) == size and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(256 * np.array([v for _, v in kept], np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(values)[::-1][:components]
    n, sums = len(fit), fit.sum(axis=0)
    white = (x - sums / n) @ vectors[:, order] / np.sqrt(values[order])
    deviation = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    return [i for i, _ in kept], n, deviation, white, values[order] / values.sum()


@pytest.mark.parametrize("size, components", [(48, 4), (3, 4)])
def test_components_match_full_decomposition(spark, size, components):
    rng = np.random.default_rng(size)
    made = rng.normal(size=(400, size)) * (1 + 2 * rng.random(size)) * 0.2
    rows = [(i if i % 50 else None, v.tolist(), "x") for i, v in enumerate(made)] + [(1000 + i, made[0].tolist(), None) for i in range(300)]
    bad = [(1, None, None), (2, [], None), (3, [None] * size, None), (4, [float("nan")] * size, None), (5, [float("inf")] * size, None), (6, [1.0], None)]
    got = sw.whitened_components(spark.createDataFrame(rows + bad, SCHEMA), components).collect()
    ids, n, deviation, white, explained = expected(rows, size, components)
    assert len(got) == len(ids) * len(explained) and {r.n for r in got} == {n}
    assert all(r.identity_error < 1e-9 for r in got)
    own = sorted((r.component, r.deviation, str(r.vec_id), r.whitened, r.explained) for r in got)
    sides = {}
    for c in range(len(explained)):
        mine = [r for r in own if r[0] == c + 1]
        want = sorted((d, str(i), w) for d, i, w in zip(deviation, ids, white[:, c]))
        assert [r[1:3] for r in mine] == [w[:2] for w in want]
        a, b = np.array([r[3] for r in mine]), np.array([w[2] for w in want])
        sides[c] = min(np.abs(a - b).max(), np.abs(a + b).max())
        assert abs(mine[0][4] - explained[c]) < 1e-12
    assert max(sides.values()) < 1e-8


def test_one_direction_far_stronger_than_the_others():
    rng = np.random.default_rng(4)
    x = np.rint(rng.normal(size=(3000, 60)) * np.append([1e6, 4000], rng.uniform(80, 100, 58))).astype(int)

    class Local(sw._Vectors):
        def __init__(self, x):
            self.x, self.n, self.sums = x, len(x), x.sum(axis=0)

        def total(self, function, kind="double"):
            return function(self.x).ravel()

    model = sw.fit_components(Local(x), 4)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:4]
    assert np.allclose(model.variances, values, rtol=1e-6) and model.identity_error < 1e-6


def test_no_variance_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], "x") for i in range(9)], SCHEMA)
    line = spark.createDataFrame([(i, [i / 4, i / 4], "x") for i in range(9)], SCHEMA)
    assert sw.whitened_components(same).count() == 0
    assert sorted({r.component for r in sw.whitened_components(line).collect()}) == [1]
    assert sw.whitened_components(same.limit(0)).count() == 0


def test_deviation_is_exact_beyond_doubles():
    x, sums = np.array([[3, -(10**6)], [10**9, 0]]), np.array([1, 10**12])
    n = 10**6 + 1
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    assert sw._deviation(x, n, sums) == [v if v < 2**63 else None for v in exact]
    assert sw._deviation(x[:1], 10, sums // 10**6) == [sum((10 * int(c) - int(s)) ** 2 for c, s in zip(x[0], sums // 10**6))]
