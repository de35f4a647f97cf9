"""Near-duplicate and nearest vectors against brute force."""

import numpy as np
import pytest

from tiffin.llm import near_vectors as module
from tiffin.llm.near_vectors import close_pairs, near_vectors
from tiffin.llm.nearest import Block, Candidates, highest_products

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, groups of near and exact copies, and odd ones (made up for the tests)."""
    draw = np.random.default_rng(8)
    x = draw.normal(size=(300, 12)).astype(np.float32)
    x[100:180] = x[100] + 0.15 * draw.normal(size=(80, 12))
    x[180:200] = x[180]
    x[200] = 0
    rows = [(k, v.tolist(), k % 2 if k < 100 else 1, "x") for k, v in enumerate(x)]
    return [*rows, rows[5], (400, None, 1, None), (450, [1.0] * 11 + [None], 1, "x"),
            (500, [float("nan")] * 12, 1, "x"), (550, x[0].tolist(), None, "x"),
            (None, x[0].tolist(), 1, "x")]


def finite(vectors: list[tuple]) -> dict[int, tuple[np.ndarray, int | None]]:
    return {i: (np.array(v, float), label) for i, v, label, _ in vectors
            if i is not None and v and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("cell", [4096, 40])
def test_links_match_brute_force(spark, vectors, monkeypatch, cell):
    monkeypatch.setattr(module, "CELL_VECTORS", cell)
    monkeypatch.setattr(module, "BLOCK_VECTORS", cell)
    known = {i: (v / np.linalg.norm(v), label) for i, (v, label) in finite(vectors).items()
             if label is not None and np.linalg.norm(v) > 0}
    links = {i: {j for j, (w, m) in known.items() if j != i and m == label and v @ w >= 0.93}
             for i, (v, label) in known.items()}
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    found = near_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()
    assert len(found) == len(vectors)
    for r in found:
        assert r.n_links == len(links.get(r.vec_id, ()))
        assert r.component_id == group.get(r.vec_id, r.vec_id)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_dense_cell_beside_loose_one_counts_links_once(spark, monkeypatch):
    monkeypatch.setattr(module, "CELL_VECTORS", 40)
    draw = np.random.default_rng(4)
    x = np.eye(12)[1] + 0.24 * draw.normal(size=(400, 12))
    x[:, 0] = -0.05
    x[200:] = np.eye(12)[0] + 0.02 * draw.normal(size=(200, 12))
    x = x.astype(np.float32)
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    rows = [(k, v.tolist(), 1, "x") for k, v in enumerate(x)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(links.tolist()))


def test_dual_traversal_finds_all_pairs(vectors):
    x = np.array([v / np.linalg.norm(v) for v, _ in finite(vectors).values() if v.any()])
    a, b = x[:170], x[130:]
    found = {(p, q) for i, j, near in close_pairs(a, b, 0.9, False)
             for p, q in zip(i[np.nonzero(near)[0]], j[np.nonzero(near)[1]], strict=True)}
    assert found == set(zip(*np.nonzero(a @ b.T >= 0.9), strict=True))


def test_highest_products_match_brute_force(spark, vectors):
    known = {i: np.floor(256 * v) for i, (v, _) in finite(vectors).items()}
    expected = {(q, rank, i, int(score)) for q in known if q % 50 == 0 for rank, (score, i) in
                enumerate(sorted(((known[q] @ v, i) for i, v in known.items() if i != q),
                                 key=lambda x: (-x[0], x[1]))[:5], 1)}
    found = highest_products(spark.createDataFrame(vectors, SCHEMA)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    few = highest_products(spark.createDataFrame(vectors[50:53], SCHEMA)).collect()
    assert len(few) == 2
    assert highest_products(spark.createDataFrame([], SCHEMA)).count() == 0


def test_products_of_vectors_of_unequal_length(spark, monkeypatch):
    monkeypatch.setattr("tiffin.llm.nearest.BLOCK_NUMBERS", 4)
    monkeypatch.setattr("tiffin.llm.nearest.PIVOT_SAMPLE", 3)
    # Made-up vectors: queries 0 and 50 have two and three components.
    rows = [(0, [1.0, 0.5], "a"), (50, [1.0, 1.0, 1.0], "a"), (1, [0.5, 0.5], "a"),
            (2, [2.0, 0.0], "a"), (3, [0.0, 0.0, 1.0], "a"), (4, [1.0], "a"), (5, [], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    found = highest_products(table).collect()
    assert {tuple(r) for r in found} == {
        (0, 1, 2, 512 * 256), (0, 2, 1, 128 * 256 + 128 * 128), (50, 1, 3, 256 * 256)}


def test_vectors_around_a_far_pivot_are_ruled_out_together(monkeypatch):
    # Two made-up groups of vectors that point away from each other.
    near = np.random.default_rng(2).integers(90, 110, (40, 4)).astype(float)
    pivots = np.array([[100.0] * 4, [-100.0] * 4])
    multiplied, keep = set(), Candidates._keep
    monkeypatch.setattr(Candidates, "_keep", lambda self, some, products, names: (
        multiplied.update(names.tolist()), keep(self, some, products, names)))
    best = Candidates(Block.of(np.arange(10), near[:10], pivots), 5)
    best.search(Block.of(np.arange(80), np.concatenate([near, -near]), pivots))
    assert multiplied == set(range(40))
    for query, scores in enumerate(best.scores.tolist()):
        others = np.delete(near, query, axis=0) @ near[query]
        assert scores == sorted(others.tolist(), reverse=True)[:5]
