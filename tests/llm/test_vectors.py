"""Near-duplicate vectors and whitening against plain computations over all vectors."""

import math

import numpy as np
import pytest

from tarmac.llm import similar_vectors
from tarmac.llm.similar_vectors import near_duplicates
from tarmac.llm.whitening import leading_components, positive_pivots, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string, component string, x int, cell int"


def table(spark, rows):
    """Vectors with further columns whose names jobs use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], k, "mine", "mine", 1, 2) for i, v, k in rows], SCHEMA)


def clusters(n, dims, seed=3):
    """Groups of vectors around a few middles, at angles on both sides of the limit, with copies."""
    rnd = np.random.default_rng(seed)
    middles = rnd.standard_normal((n // 12 + 1, dims))
    rows = []
    for i in range(n):
        v = middles[rnd.integers(len(middles))] + rnd.standard_normal(dims) * rnd.choice([0.02, 0.1, 0.15, 0.2])
        rows.append((i, v * rnd.uniform(0.1, 9), int(rnd.integers(2))))
    rows += [(n + i, rows[i][1], rows[i][2]) for i in range(0, n, 7)]
    return rows


def plain_links(rows):
    links = {i: set() for i, _, _ in rows}
    for i, v, k in rows:
        for j, w, m in rows:
            if i < j and k == m and v @ w / math.sqrt((v @ v) * (w @ w)) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    least = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in least:
                least[j] = i
                todo += links[j]
    return {i: (len(links[i]), least[i], least[i] == i) for i in links}


@pytest.mark.parametrize("dims, cell_vectors, part_vectors", [(24, 4000, 8000), (24, 20, 8000), (20, 50, 30), (3, 10, 40)])
def test_links_equal_all_pairs(spark, monkeypatch, dims, cell_vectors, part_vectors):
    monkeypatch.setattr(similar_vectors, "CELL_VECTORS", cell_vectors)
    monkeypatch.setattr(similar_vectors, "PART_VECTORS", part_vectors)
    rows = clusters(500, dims)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicates(table(spark, rows)).collect()}
    assert got == plain_links(rows)


def test_links_of_odd_vectors(spark):
    rows = [
        (1, [1, 0], 5), (2, [2, 0], 5), (3, [1, 0], None), (4, [0, 0], 5), (5, [0, 0], 5), (6, None, 5), (7, [1, None], 5),
        (8, [math.nan, 1], 5), (9, [math.inf, 1], 5), (10, [], 5), (11, [1, 0, 0], 5), (12, [1e300, 0], 5), (13, [1e-300, 0], 5),
        (14, [-1, 0], 5), (1, [1, 0], 5), (None, [1, 0], 5), (None, None, None),
    ]
    got = sorted((tuple(r) for r in near_duplicates(table(spark, rows)).collect()), key=str)
    together = [(1, 5, 1, True)] * 2 + [(2, 5, 1, False), (12, 5, 1, False), (13, 5, 1, False), (None, 5, 1, False), (None, 0, None, False)]
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 10, 11, 14)]
    assert got == sorted(together + alone, key=str)
    assert near_duplicates(table(spark, [])).count() == 0
    assert near_duplicates(table(spark, rows[2:4])).count() == 2


def test_whitening_equals_plain_eigenvectors(spark):
    rnd = np.random.default_rng(5)
    vectors = rnd.standard_normal((300, 20)) * 0.9 ** np.arange(20) + 3
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(900 + i, vectors[0], 1) for i in range(50)]
    got = whiten(table(spark, rows)).toPandas()
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(0)
    values, directions = np.linalg.eigh(np.cov(np.unique(x, axis=0).T, bias=True))
    assert len(got) == 350 * 16 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k in range(16):
        rows_of = got[got["component"] == k + 1].set_index("vec_id")
        plain = (x - sums / n) @ directions[:, -1 - k] / math.sqrt(values[-1 - k])
        mine = rows_of["whitened"].loc[range(300)].to_numpy()
        assert min(np.abs(mine - plain).max(), np.abs(mine + plain).max()) < 1e-7
        assert np.allclose(rows_of["explained"], values[-1 - k] / values.sum(), rtol=1e-9)
        assert np.allclose(rows_of["whitened"].loc[range(900, 950)], mine[0], rtol=0, atol=1e-12)
        assert rows_of["deviation"].loc[range(300)].tolist() == ((n * x - sums) ** 2).sum(1).tolist()


def test_whitening_of_odd_vectors(spark):
    odd = [(1, None, 0), (2, [1, None], 0), (3, [math.nan, 1], 0), (4, [math.inf, 1], 0), (5, [], 0), (6, [1, 2, 3], 0), (7, [1e30, 1], 0)]
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, odd[:5])).count() == 0
    assert whiten(table(spark, [(1, [1, 2], 0), (2, [1, 2], 0)])).count() == 0
    got = whiten(table(spark, odd + [(8, [1, 2], 0), (8, [1, 2], 0), (None, [2, 4], 0)])).collect()
    assert sorted((str(r["vec_id"]), r["component"], r["n"], round(abs(r["whitened"]), 9)) for r in got) == [("8", 1, 2, 1.0)] * 2 + [("None", 1, 2, 1.0)]


def test_large_numbers_keep_exact_deviations(spark):
    rows = [(i, [v, 0.0], 0) for i, v in enumerate((0, 2**20, 2**26))]
    got = {r["vec_id"]: r["deviation"] for r in whiten(table(spark, rows)).collect()}
    x = [64 * v for v in (0, 2**20, 2**26)]
    assert got == {i: d if (d := (3 * c - sum(x)) ** 2) < 2**63 else None for i, c in enumerate(x)}


@pytest.mark.parametrize("spectrum", [[5.0] * 20 + [1] * 10, 0.5 ** np.arange(40), [3, 2, 0, 0, 0], np.linspace(1, 2, 50), [7]])
def test_components_of_given_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn * np.asarray(spectrum, float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    expected = sorted((v for v in spectrum if v > 0), reverse=True)[:16]
    values, directions = leading_components(matrix, 16)
    assert np.allclose(values, expected, rtol=1e-8)
    assert np.abs(matrix @ directions - directions * values).max() < 1e-12 * max(spectrum)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-9)
    assert positive_pivots(matrix, 1.5) == sum(v > 1.5 for v in spectrum)
