"""Shared trainers against plain, direct calculations."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from amrflow.ml import plans as P
from amrflow.ml.data import DrugData
from amrflow.ml.learners import ModelSpec


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 60)
    x = (rng.random((60, 7)) < 0.4).astype(np.float32)
    x[:, 2] = np.where(rng.random(60) < 0.8, y, 1 - y)
    x[:, 5] = 1  # never varies
    return x, y, np.arange(60) % 4 != 0


def plain_tree(x, target, value, depth, min_leaf=1, pure=lambda t: len(set(t)) == 1):
    """Recursive fit: the value that the tree gives for a row of features."""
    if depth == 0 or pure(target):
        return lambda row: value(target, x)
    best = None
    for f in range(x.shape[1]):
        right = x[:, f] > 0
        if min(right.sum(), (~right).sum()) < min_leaf:
            continue
        spread = sum(((target[side] - target[side].mean()) ** 2).sum() for side in (right, ~right))
        if best is None or spread < best[0] - 1e-9:
            best = spread, f, right
    if best is None:
        return lambda row: value(target, x)
    _, f, right = best
    yes, no = (plain_tree(x[side], target[side], value, depth - 1, min_leaf, pure) for side in (right, ~right))
    return lambda row: (yes if row[f] > 0 else no)(row)


FAMILIES = [("lr", {"C": 1.0}), ("rf", {"n_estimators": 150}), ("gbt", {"n_estimators": 5}), ("svm", {})]


def peak_megabytes(run) -> float:
    tracemalloc.start()
    run()
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    return peak


def test_trees_of_a_forest_stay_in_their_tasks(spark, monkeypatch):
    rows = [(str(i), float(i % 2), 1.0, i // 2 % 2, Vectors.dense([i % 2, i // 10 % 2, 1])) for i in range(40)]
    train = spark.createDataFrame(rows, ["sample_id", "label", "weight", "fold", "features"])
    data = DrugData("drug", train, train.select("sample_id", "label", "features"), ["telling", "idle", "constant"])
    monkeypatch.setattr(P, "MAX_GATHERED_FOREST", 40 * 149)
    monkeypatch.setattr(P, "fit_pipeline", None)  # would bring the fitted trees to the session
    found = P._scored_test_rows(spark, data, ModelSpec("rf", {"n_estimators": 150}), [0, 1], 40, 40.0).collect()
    assert sorted(r.sample_id for r in found) == sorted(str(i) for i in range(40))
    assert all(r.pred == r.y == int(r.sample_id) % 2 and (r.score > 0.5) == (r.y == 1) for r in found)
