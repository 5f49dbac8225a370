"""Tune-and-test and attribution jobs: structure, best-candidate choice and additivity."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from amrflow.ml import plans as P
from amrflow.ml.learners import ModelSpec, fit_pipeline
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def frames(spark):
    return P.holdout_frames(spark, sf_dir("sf0.01"))


def test_holdout_frames_keep_drugs_with_enough_rows(spark, frames):
    rows = P.drug_dataset(spark, sf_dir("sf0.01")).groupBy("drug").count().collect()
    eligible = sorted(r.drug for r in rows if r["count"] >= P.MIN_DRUG_ROWS)
    assert sorted(d.drug for d in frames) == eligible
    for d in frames:
        assert d.test.join(d.train, "sample_id", "left_semi").count() == 0


def test_linear_attributions_add_up_to_margin(spark, frames):
    data = frames[0]
    spec = ModelSpec("lr", {"C": 1.0, "penalty": "l2"})
    indices = list(range(0, len(data.genes), 3))
    attr, base = P.linear_model_attributions(spark, data, spec, indices)
    n, sw = P._fit_stats(data.train)
    model = fit_pipeline(spec, data.train, indices, n, sw)
    probs = {r.sample_id: float(r.probability[1]) for r in model.transform(data.test).collect()}
    sums = {r.sample_id: r.s for r in attr.groupBy("sample_id").agg(F.sum("phi").alias("s")).collect()}
    assert set(sums) == set(probs)
    for sid, s in sums.items():
        p = probs[sid]
        assert abs(base + s - math.log(p / (1 - p))) < 1e-6


def test_forest_attributions_add_up_to_probability(spark, frames):
    data = frames[0]
    spec = ModelSpec("rf", dict(P.ATTRIBUTION_FOREST, n_estimators=15))
    indices = list(range(0, len(data.genes), 2))
    attr, base = P.forest_attributions(spark, data, spec, indices)
    n, sw = P._fit_stats(data.train)
    model = fit_pipeline(spec, data.train, indices, n, sw)
    probs = {r.sample_id: float(r.probability[1]) for r in model.transform(data.test).collect()}
    sums = {r.sample_id: r.s for r in attr.groupBy("sample_id").agg(F.sum("phi").alias("s")).collect()}
    assert set(sums) == set(probs)
    for sid, s in sums.items():
        assert abs(base + s - probs[sid]) < 1e-9


def test_holdout_is_disjoint_and_validated(spark):
    root = sf_dir("sf0.01")
    holdout = P.holdout_dataset(spark, root)
    modelling = P.drug_dataset(spark, root)
    assert holdout.join(modelling, ["drug", "sample_id"], "left_semi").count() == 0
    assert holdout.join(modelling, "sample_id", "left_semi").count() == 0
    result = P.holdout_validation(spark, root).collect()
    eligible = {r.drug for r in modelling.groupBy("drug").count().collect() if r["count"] >= P.MIN_DRUG_ROWS}
    counts = {r.drug: r["count"] for r in holdout.groupBy("drug").count().collect()}
    assert {r.drug for r in result} == {d for d in eligible if counts.get(d, 0) > 0}
    for r in result:
        assert r.n_rows == counts[r.drug]
        for m in ("f1", "recall", "precision", "accuracy"):
            assert 0.0 <= r[m] <= 1.0
        assert -1.0 <= r.mcc <= 1.0


def test_explain_uses_tuned_winner(spark, frames):
    out = tempfile.mkdtemp(prefix="amrflow-tuned-")
    drug = frames[0].drug
    # a tuning output with one winner: the linear model with C = 0.5
    spark.createDataFrame([(drug, "lr", 0, {"C": "0.5", "penalty": "l2"}, 0.9)],
                          "drug string, model string, candidate int, params map<string,string>, mean_auc double") \
        .write.parquet(out + "/best")
    spark.createDataFrame([(drug, "lr", True), (drug, "rf", False)], "drug string, model string, winner boolean") \
        .write.parquet(out + "/scoreboard")
    choice = P.tuned_choice(spark, out)
    assert choice == {drug: ModelSpec("lr", {"C": "0.5", "penalty": "l2"})}
    paths = P.explain(spark, frames[:1], out + "/explain", choice)
    bases = spark.read.parquet(paths["base_values"]).collect()
    assert [(r.drug, r.model) for r in bases] == [(drug, "lr")]
    assert spark.read.parquet(paths["importance"]).count() > 0


def test_only_boosted_trees_leave_classes_unweighted():
    from amrflow.ml.learners import ModelSpec, uses_weights

    assert not uses_weights(ModelSpec("gbt", {"n_estimators": 200}))
    assert all(uses_weights(ModelSpec(family, {})) for family in ("lr", "rf", "svm"))
