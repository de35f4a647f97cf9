"""Search by blocks of small integers against brute force in double precision."""

import numpy as np
import pytest

from tiffin.llm import block_search
from tiffin.llm.block_search import Block, bounded_products, nearest_by_blocks

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows: list[tuple], every: int, k: int) -> dict[int, list[tuple[int, float]]]:
    known = {i: np.array(v, float) for i, v, *_ in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    return {q: sorted(((i, float((x * known[q]).sum())) for i, x in known.items()
                       if i != q and len(x) == len(known[q])),
                      key=lambda x: (-x[1], x[0]))[:k] for q in known if q % every == 0}


@pytest.mark.parametrize("numbers", [1 << 19, 600])
def test_nearest_match_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(block_search, "BLOCK_NUMBERS", numbers)
    draw = np.random.default_rng(5)
    x = draw.normal(size=(400, 12)).astype(np.float32)
    x[100:160] = x[100]
    x[160:200] = x[100] * draw.uniform(0.999, 1.001, size=(40, 12))
    x[200] = 0
    rows = [(k, v.tolist(), 1, "x") for k, v in enumerate(x)]
    # Made up: repeated, null, non-finite and shorter vectors, and a row without an id.
    rows += [rows[40], (440, None, 1, "x"), (460, [1.0] * 11 + [None], 1, "x"),
             (480, [float("inf")] * 12, 1, "x"), (None, x[0].tolist(), 1, "x"),
             (500, [1.0, 2.0], 1, "x"), (501, [0.5, 1.0], 1, "x"), (520, [1.0], 1, "x")]
    found: dict[int, list] = {}
    result = nearest_by_blocks(spark.createDataFrame(rows, SCHEMA), every=20, k=20).collect()
    for r in sorted(result, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    expected = {q: v for q, v in brute_force(rows, 20, 20).items() if v}
    assert found == expected


def test_empty_table(spark):
    assert nearest_by_blocks(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_hold_for_long_vectors():
    draw = np.random.default_rng(6)
    x = draw.normal(size=(40, 3000)) * draw.uniform(0.01, 100, size=(40, 1))
    a, b = Block.of(np.arange(20), x[:20]), Block.of(np.arange(20), x[20:])
    products, off = bounded_products(a, b)
    assert (np.abs(products - x[:20] @ x[20:].T) <= off).all()
    assert (off < 0.03 * np.outer(*(np.linalg.norm(y, axis=1) for y in (x[:20], x[20:])))).all()
