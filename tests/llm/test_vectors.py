"""Near copies and hard negatives among vectors against brute force. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from fieldscore.llm import multi_index, near_vectors
from fieldscore.llm.cover_tree import CoverTree, close_pairs

SCHEMA = "vec_id long, embedding array<float>, label int, _key string, node string, vector int, group int"


def vectors() -> list[tuple]:
    """Clusters, chains, exact and scaled copies, and vectors that take no part; other columns have clashing names."""
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(6, 8))
    points = [m + rng.normal(size=8) * s for m in middles for s in (0.01, 0.05, 0.1, 0.2) for _ in range(12)]
    chain = [np.array([math.cos(k / 6), math.sin(k / 6), *[0] * 6]) for k in range(12)]
    rows = [(k, p.tolist(), k % 3) for k, p in enumerate(points)]
    rows += [(1000 + k, p.tolist(), 7) for k, p in enumerate(chain)]
    rows += [(2000 + k, (points[0] * (k % 2 + 1)).tolist(), 0) for k in range(9)]
    odd = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf"), 1.0], [1.0, 2.0]]
    rows += [(3000 + k, v, 1) for k, v in enumerate(odd)] + [(4000, chain[0].tolist(), None), (None, chain[0].tolist(), 7)]
    return [(*r, "k", "n", 1, 2) for r in [*rows, rows[5]]]


def usable(v: list | None) -> bool:
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def padded(v: list) -> np.ndarray:
    return np.array([*v, *[0.0] * (8 - len(v))], np.float32).astype(float)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(vectors(), SCHEMA).repartition(4)


def test_cover_tree_finds_all_close_pairs():
    rng = np.random.default_rng(5)
    points = np.concatenate([near_vectors.unit(rng.normal(size=(1, 5)) + rng.normal(size=(n, 5)) * 0.1) for n in (1, 40, 300)])
    tree, other = CoverTree(points, 0.02), CoverTree(points[::3], 0.02)
    found = {(a, b) for i, j, m in close_pairs(tree, other, 0.97) for a, b in zip(*(x.tolist() for x in (i[np.nonzero(m)[0]], j[np.nonzero(m)[1]])))}
    rows, columns = np.nonzero(tree.units @ other.units.T >= 0.97)
    assert found == set(zip(rows.tolist(), columns.tolist()))
    for node, (begin, end) in enumerate(tree.children):
        assert end == begin or tree.first[begin] == tree.first[node]  # levels are nested


@pytest.mark.parametrize("block", [4, 2048])
def test_near_vectors_match_brute_force(spark, table, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK_POINTS", block)
    rows = vectors()
    linked = [
        [
            j
            for j, (_, w, m, *_) in enumerate(rows)
            if None not in (label, m) and m == label and usable(v) and usable(w) and any(v) and any(w)
            and padded(v) @ padded(w) >= 0.98 * np.linalg.norm(padded(v)) * np.linalg.norm(padded(w))
        ]
        for _, v, label, *_ in rows
    ]
    root = list(range(len(rows)))
    while (lower := [min([root[i], *(root[j] for j in js)]) for i, js in enumerate(linked)]) != root:
        root = lower
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    expected = [(r[0], max(0, len(js) - 1), ids[root[i]], ids[root[i]] == r[0]) for i, (r, js) in enumerate(zip(rows, linked))]
    assert sorted(map(str, map(tuple, near_vectors.near_vectors(table).collect()))) == sorted(map(str, expected))
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("cell", [8, 2048])
def test_hard_negatives_match_brute_force(spark, table, monkeypatch, cell):
    monkeypatch.setattr(multi_index, "CELL_ROWS", cell)
    rows = [(i, np.floor(256 * padded(v)), label) for i, v, label, *_ in vectors() if usable(v) and None not in (i, label)]
    expected = []
    for i, v, label in (r for r in rows if r[0] % 5 == 0):
        scored = sorted((-int(v @ w), j, m) for j, w, m in rows if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, j) for s, j, m in scored if m != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            expected += [(i, positive, k + 1, j, -p, -s) for k, (s, j) in enumerate(fits)]
    got = multi_index.mine_hard_negatives(table, "vec_id % 5 = 0").collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len(got) > 100
    assert multi_index.mine_hard_negatives(spark.createDataFrame([], SCHEMA), "true").count() == 0


def test_search_stops_before_the_last_cell(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "CELL_ROWS", 50)
    rng = random.Random(1)
    rows = [(k, [round(rng.gauss(800 * (k % 5 == c), 9)) for c in range(4)], 0) for k in range(2000)]
    index = multi_index.build_index(spark.createDataFrame(rows, "id long, vector array<long>, label long"), 4)
    visited = []
    read = index.piece
    index.piece = lambda *place: visited.append(place) or read(*place)
    window = multi_index.Window(5)
    multi_index.search(index, np.array([800.0, 0, 0, 0]), [window], lambda ids, labels: ids >= 0)
    assert len(window.ids) == 5 and len(visited) < sum(map(len, index.cells.values()))
