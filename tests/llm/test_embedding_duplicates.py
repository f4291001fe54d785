"""Near duplicates among vectors against all cosines."""

import numpy as np
import pytest

from urbanflow.llm import embedding_duplicates as dup


def _expected(ids, vectors, threshold=0.95):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= threshold
    smallest = np.array(ids)
    while True:
        least = np.where(linked, smallest[None], np.iinfo(np.int64).max).min(axis=1)
        if (least == smallest).all():
            return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), smallest)}
        smallest = least


def _groups(rng, sizes, noise, dimensions=48):
    """Unrelated vectors, and groups of copies with some noise."""
    centres = np.repeat(rng.normal(size=(len(sizes), dimensions)), sizes, axis=0)
    return np.concatenate([rng.normal(size=(300, dimensions)), centres + rng.normal(size=centres.shape) * noise])


@pytest.mark.parametrize("noise", [0.0, 0.1, 0.2, 0.25])
def test_links_and_groups(spark, monkeypatch, noise):
    monkeypatch.setattr(dup, "_CROWD_ROWS", 30)
    monkeypatch.setattr(dup, "_BLOCK_ROWS", 40)
    rng = np.random.default_rng(int(noise * 100))
    vectors = _groups(rng, [2, 3, 5, 40, 400], noise) * rng.uniform(0.5, 2, (750, 1))
    ids = rng.permutation(len(vectors)).tolist()
    table = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, row string")
    found = {r["vec_id"]: r for r in dup.near_duplicates(table.repartition(5)).collect()}
    expected = _expected(ids, vectors)
    links = np.array([[found[i]["n_links"], expected[i][0]] for i in ids])
    assert (links[:, 0] <= links[:, 1]).all()
    assert links[:, 0].sum() >= 0.998 * links[:, 1].sum()
    assert {i: r["component_id"] for i, r in found.items()} == {i: c for i, (_, c) in expected.items()}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [], [3.0, 1.0], [3.0, 1.0], [1e200, 3e199], [-3.0, -1.0]]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(8, [3.0, 1.0]), (None, [0.0, 5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(((r["vec_id"] if r["vec_id"] is not None else -1, r["n_links"], r["component_id"]) for r in dup.near_duplicates(table).collect()))
    alone = [(i, 0, i) for i in (0, 1, 2, 3, 4, 5, 6, 10)]
    assert found == sorted([(-1, 0, None), *alone, (7, 3, 7), (8, 3, 7), (8, 3, 7), (9, 3, 7)])
    assert dup.near_duplicates(table.where("false")).count() == 0
    assert dup.near_duplicates(table.where("vec_id < 3")).count() == 3


def test_nearest_lattice_point():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(500, 8)) * 2
    found = dup.nearest_lattice_point(points)
    assert np.ptp(found % 1, axis=1).max() == 0 and (found.sum(axis=1) % 2 == 0).all()
    nearest = ((points - found) ** 2).sum(axis=1)
    around = ((points[:, None] - found[:, None] - dup._shortest_vectors()[None]) ** 2).sum(axis=-1)
    assert (nearest <= around.min(axis=1) + 1e-12).all() and nearest.max() <= 1 + 1e-12


def test_tables_reach_the_wanted_recall():
    for blocks in (1, 2):
        assert dup.tables_needed(64, 0.95, blocks, 0.9) < dup.tables_needed(64, 0.95, blocks, 0.999) < 20
