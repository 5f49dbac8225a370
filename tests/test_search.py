"""Cross-validated fits run side by side and report every metric."""

from __future__ import annotations

import threading

from pyspark.ml.linalg import Vectors

from amrflow.ml import plans as P
from amrflow.ml.data import DrugData
from amrflow.ml.learners import ModelSpec


def test_study_reports_mean_and_spread_of_every_metric(spark):
    rows = [(str(i), float(i % 2), 1.0, i // 2 % 5, Vectors.dense([i % 2, i // 10 % 2, 1.0])) for i in range(40)]
    train = spark.createDataFrame(rows, ["sample_id", "label", "weight", "fold", "features"]).coalesce(1).cache()
    data = DrugData("drug", train, None, ["telling", "idle", "constant"])
    linear = ModelSpec("lr", {"C": 1.0, "penalty": "l2"})
    result = P._study(spark, [data], [
        ("all", linear, ("all", 0)), ("best", linear, ("chi2", 1))]).collect()
    assert {r.setting for r in result} == {"all", "best"}
    for r in result:
        assert r["rank"] == 1
        for metric in P.METRIC_NAMES:
            assert r[f"{metric}_mean"] == 1.0 and r[f"{metric}_std"] == 0.0
