"""Links and groups of vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tripmart.llm import vectors as v


def expected(rows: list[tuple], threshold: float) -> dict:
    data = np.array([r[1] for r in rows])
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    alike = data @ data.T >= threshold
    labels = v._lowest_labels(len(rows), *np.nonzero(alike))
    ids = np.array([r[0] for r in rows])
    return {r[0]: (int(alike[i].sum()) - 1, int(ids[labels == labels[i]].min())) for i, r in enumerate(rows)}


@pytest.mark.parametrize("block", [1500, 20])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(v, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    data = np.concatenate([rng.normal(size=(200, 24)), centres[rng.integers(0, 30, 300)] + rng.normal(
        size=(300, 24)) * rng.choice([0.0, 0.1, 0.2], 300)[:, None]])
    rows = [(3 * i + 2, x.tolist()) for i, x in enumerate(data)]
    got = {r[0]: (r[1], r[2]) for r in v.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)).collect()}
    want = expected(rows, 0.9)
    assert all(got[k][0] <= want[k][0] for k in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert sum(got[k] == want[k] for k in want) >= 0.98 * len(want)


def test_links_of_a_group_with_a_third_of_the_rows(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(3000, 64))
    data[:1000] = rng.normal(size=64) + 0.3 * data[:1000]
    rows = [(i, x.tolist()) for i, x in enumerate(data)]
    got = {r[0]: (r[1], r[2]) for r in v.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    want = expected(rows, 0.9)
    assert all(got[k][0] <= want[k][0] for k in want)
    assert sum(n for n, _ in got.values()) >= 0.9 * sum(n for n, _ in want.values())
    assert all(got[k][1] == want[k][1] for k in want)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [1.0, 2.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None]),
            (8, [nan, 1.0]), (9, [inf, 1.0]), (None, [1.0, 2.0]), (10, [1.0, 2.0, 0.0]), (11, [1e200, 2e200])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, node string")
    got = {r[0]: tuple(r)[1:] for r in v.near_duplicate_vectors(docs).collect()}
    want = {i: (0, i, True) for i, _ in rows}
    want |= {1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 11: (3, 1, False)}
    assert got == want
    assert v.near_duplicate_vectors(docs.limit(0)).collect() == []
