"""Nearest neighbours across many cells of an index; all vectors are made up for the tests."""

import numpy as np
import pytest

from roadlake.llm import nearest


def clustered(clusters: int, each: int) -> np.ndarray:
    """Tight groups of vectors around far-apart centres."""
    random = np.random.default_rng(3)
    return (random.standard_normal((clusters, 1, 24)) + 0.05 * random.standard_normal((clusters, each, 24))).reshape(-1, 24)


def index_of(x: np.ndarray, cells: int) -> nearest.Projection:
    return nearest.Projection(np.linalg.norm(x, axis=1).max() * (1 + 1e-9), x.shape[1], x, cells)


def test_tree_finds_the_cells_that_a_full_table_shows():
    x = clustered(40, 25)
    index = index_of(x, 37)
    points = index.vectors(x)
    cells = np.flatnonzero(index.children[:, 0] < 0)
    assert len(cells) == 37
    inside = ((points[:, None] >= index.low[cells]) & (points[:, None] < index.high[cells])).all(axis=2)
    assert (inside.sum(axis=1) == 1).all() and (cells[np.argmax(inside, axis=1)] == index.cell(points)).all()
    reach = np.linspace(0, 60, len(x))
    who, cell = index.cells_within(points, reach)
    near = nearest.box_distance(points, index.low[cells], index.high[cells]) <= reach[:, None]
    assert set(zip(who.tolist(), cell.tolist())) == {(int(i), int(cells[j])) for i, j in np.argwhere(near)}
    assert len(index.cells_within(points[:0], reach[:0])[0]) == 0


def test_share_of_open_cells_falls_as_the_table_grows():
    shares = []
    for clusters in (20, 80, 320):
        x = clustered(clusters, 50)
        x /= np.linalg.norm(x, axis=1)[:, None]
        index, asked = index_of(x, clusters), x[::50]
        kth = np.sort(asked @ x.T, axis=1)[:, -20]
        who, _ = index.cells_within(index.queries(asked), index.reach(asked, kth))
        shares.append(len(who) / (len(asked) * clusters))
    assert shares[0] > shares[1] > shares[2] and shares[2] < 0.2


@pytest.mark.parametrize("clusters", [60, 1])
def test_neighbours_across_cells(spark, monkeypatch, clusters):
    monkeypatch.setattr(nearest, "CELL_ROWS", 100)
    x = clustered(clusters, 1800 // clusters)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=10).collect()
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert len(got) == 90 * 10
    assert all(abs(r.score - scores[r.query_id, r.vec_id]) < 1e-9 for r in got)
    assert sum(r.vec_id in best[r.query_id] for r in got) >= 0.9 * len(got)
