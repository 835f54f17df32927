import numpy as np
import pandas as pd
import pytest

from hirelens.operators.density import density_clusters


def plain_clusters(x: np.ndarray, eps: float, min_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Clusters by the distances of all pairs."""
    near = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)) <= eps
    core = near.sum(axis=1) >= min_rows
    label = np.full(len(x), -1)
    for i in np.flatnonzero(core):
        if label[i] < 0:
            label[i], todo = label.max() + 1, [i]
            while todo:
                found = np.flatnonzero(near[todo.pop()] & core & (label < 0))
                label[found] = label[i]
                todo.extend(found)
    for i in np.flatnonzero(~core):
        around = label[near[i] & core]
        label[i] = around.min() if len(around) else -1
    return label, core


@pytest.mark.parametrize("dims, spread", [(2, 6.0), (3, 4.0)])
def test_clusters_equal_those_by_all_pairs(spark, dims, spread):
    rng = np.random.default_rng(dims)
    groups = [rng.normal(c, 0.5, (n, dims)) for c, n in zip(rng.uniform(-spread, spread, (6, dims)), (300, 120, 60, 30, 12, 5), strict=True)]
    x = np.vstack([*groups, rng.uniform(-spread, spread, (150, dims)), np.zeros((40, dims))])
    x = x[rng.permutation(len(x))]
    cols = [f"c{j}" for j in range(dims)]
    rows = pd.DataFrame(x, columns=cols).assign(place=np.arange(len(x)) * 7 - 50, cell="kept")
    got = density_clusters(spark.createDataFrame(rows), cols, "place", 0.6, 8).toPandas().sort_values("place")
    label, core = plain_clusters(x, 0.6, 8)
    assert label.max() >= 2 and (label == -1).any() and (~core & (label >= 0)).any()
    assert got["is_core"].tolist() == core.tolist()
    assert got["cluster"].tolist() == label.tolist()
    assert (got["cell"] == "kept").all()


def test_close_rings_and_blocks_of_one_cell(spark, monkeypatch):
    """Two long clusters that nearly touch are told apart by their rows, also where a cell has several blocks."""
    monkeypatch.setattr("hirelens.operators.density.BLOCK_ROWS", 5)
    rng = np.random.default_rng(1)
    x = np.vstack([np.column_stack([rng.uniform(0, 4, 400), rng.uniform(0, 0.3, 400) + y]) for y in (0, 0.75, 2.0)])
    got = density_clusters(spark.createDataFrame(pd.DataFrame(x, columns=["u", "v"]).assign(n=range(len(x)))),
                           ["u", "v"], "n", 0.5, 5).toPandas().sort_values("n")
    assert got["cluster"].tolist() == plain_clusters(x, 0.5, 5)[0].tolist()


def test_no_rows_and_only_noise(spark):
    empty = spark.createDataFrame([], "u double, n long")
    assert density_clusters(empty, ["u"], "n", 1.0, 2).collect() == []
    apart = spark.createDataFrame([(0.0, 1), (5.0, 2)], "u double, n long")
    assert {(r.n, r.cluster, r.is_core) for r in density_clusters(apart, ["u"], "n", 1.0, 2).collect()} == {(1, -1, False), (2, -1, False)}
