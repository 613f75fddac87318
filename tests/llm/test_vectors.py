"""Whitening and nearest neighbours against plain numpy."""

import numpy as np
import pytest

from footfall.llm import nearest, whitening
from footfall.llm.vectors import embeddings, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, index long, bits int, n long"


def table(spark, rows):
    """Made-up vectors with columns no operator expects."""
    return spark.createDataFrame([(i, vector, 0, "v", 7, 7, 7) for i, vector in rows], SCHEMA).repartition(3)


def odd_vectors(spark, width=6):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=width).tolist()) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(25)]  # one vector many times
    rows += [(200, None), (201, []), (202, [None] * width), (203, [float("nan")] * width), (204, [1.0]),
             (205, [float("inf")] + [0.0] * (width - 1)), (206, [0.0] * width), (207, [1e30] + [0.0] * (width - 1))]
    return table(spark, rows)


def plain_whitening(vectors, components=16):
    x = np.floor(vectors.clip(-2.0**26, 2.0**26) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    deviation = [int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total))) for row in x]
    centred = distinct - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return n, deviation, (x - total / n) @ directions / np.sqrt(values), values / values.sum()


def check_whitening(spark, docs, components=16):
    rows = sorted(usable_vectors(docs).collect())
    n, deviation, expected, explained = plain_whitening(np.array([r.vector for r in rows]), components)
    got = sorted(whitening.whiten(docs, components).collect(), key=lambda r: (r.vec_id, r.component))
    assert len(got) == expected.size and {r.n for r in got} == {n}
    assert [r.deviation for r in got[::expected.shape[1]]] == [d if d < 2**63 else None for d in deviation]
    projected = np.array([r.whitened for r in got]).reshape(expected.shape)
    assert np.allclose(projected * np.sign((projected * expected).sum(axis=0)), expected, atol=1e-6)
    if expected.shape[1] == len(rows[0].vector):
        assert np.allclose([r.explained for r in got[:len(explained)]], explained)
    assert max(r.identity_error for r in got) < 1e-6


def test_whitening_equals_numpy(spark, tables):
    check_whitening(spark, embeddings(spark, str(tables / "sf0.001")))
    check_whitening(spark, odd_vectors(spark).where("vec_id <> 207"))


def test_whitening_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 2)
    check_whitening(spark, odd_vectors(spark).where("vec_id <> 207"), 3)


def test_whitening_without_variance(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    same = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, None)] * 4
    line = whitening.whiten(table(spark, [(1, [0.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert sorted((r.vec_id, r.component, r.whitened and abs(round(r.whitened, 9))) for r in line) == [
        (1, 1, 1.0), (1, 2, None), (2, 1, 1.0), (2, 2, None)]
    assert whitening.whiten(odd_vectors(spark)).count() == 87 * 6


def plain_neighbours(rows, is_query, count=10):
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.vector for r in rows])
    out = {}
    for i in np.flatnonzero([is_query(v) for v in ids]):
        score = np.sqrt(((x[i] - x) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, score)) if ids[j] != ids[i]][:count]
        out[int(ids[i])] = [(rank + 1, int(ids[j]), score[j]) for rank, j in enumerate(order)]
    return out


def found_neighbours(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


def test_neighbours_of_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 5)
    docs = odd_vectors(spark)
    rows = [r for r in usable_vectors(docs).collect() if any(r.vector)]
    got = found_neighbours(nearest.nearest_neighbours(docs, "vec_id % 3 = 0"))
    expected = plain_neighbours(rows, lambda i: i % 3 == 0)
    assert got.keys() == expected.keys()
    for query, found in got.items():
        assert [f[:2] for f in found] == [e[:2] for e in expected[query]]
        assert np.allclose([f[2] for f in found], [e[2] for e in expected[query]])


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 0.0])], [(0, [1.0, 0.0]), (1, [1.0, 1.0])]])
def test_neighbours_in_tiny_tables(spark, rows):
    got = found_neighbours(nearest.nearest_neighbours(table(spark, rows), "vec_id % 100 = 0"))
    assert got == ({0: [(1, 1, 1.0)]} if len(rows) == 2 else {})


def test_neighbour_recall(spark, tables):
    docs = embeddings(spark, str(tables / "sf0.1"))
    got = found_neighbours(nearest.nearest_neighbours(docs, "vec_id % 20 = 0"))
    expected = plain_neighbours(usable_vectors(docs).collect(), lambda i: i % 20 == 0)
    hits = sum(len({f[1] for f in got[q]} & {e[1] for e in expected[q]}) for q in expected)
    assert got.keys() == expected.keys() and hits >= 0.95 * 10 * len(expected)
