"""Datasets, splits, feature statistics and attributions: SQL checks and split laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from amrflow.operators import features as FE
from amrflow.operators import splits as S
from amrflow.plans import attribution as A
from amrflow.plans import modeling as P
from tests.conftest import assert_same_rows, duckdb_result, sf_dir

CASES = [
    (P.drug_dataset, P.DRUG_DATASET_SQL),
    (P.class_counts_by_split, P.CLASS_COUNTS_BY_SPLIT_SQL),
    (P.drug_min_samples, P.MIN_SAMPLE_DRUGS_SQL),
    (P.class_weights, P.CLASS_WEIGHTS_SQL),
    (P.feature_standardize, P.FEATURE_MEAN_SCALE_SQL),
    (P.chi2_scores, P.CHI2_SCORES_SQL),
    (P.chi2_top_k, P.CHI2_TOP_K_SQL),
    (A.linear_attribution, A.LINEAR_ATTRIBUTION_SQL),
    (A.attribution_importance, A.ATTRIBUTION_IMPORTANCE_SQL),
    (A.top_features_bar, A.TOP_FEATURES_BAR_SQL),
    (A.beeswarm_points, A.BEESWARM_POINTS_SQL),
    (A.base_value, A.BASE_VALUE_SQL),
    (A.waterfall_rows, A.WATERFALL_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, sf):
    folder = sf_dir(sf)
    assert_same_rows(query(spark, folder), sql, folder)


def test_holdout_meets_quotas(spark):
    folder = sf_dir("sf0.01")
    split = P.stratified_holdout(spark, folder)
    got = {(r.drug, r.split, r.label): r.n for r in split.groupBy("drug", "split", "label").agg(F.count("*").alias("n")).collect()}
    expected = duckdb_result(P.CLASS_COUNTS_BY_SPLIT_SQL, folder)
    for rec in expected.itertuples():
        assert got.get((rec.drug, rec.split, rec.label), 0) == rec.n_rows
    again = {(r.drug, r.sample_id): r.split for r in P.stratified_holdout(spark, folder).collect()}
    assert again == {(r.drug, r.sample_id): r.split for r in split.collect()}


def test_published_quota_sizes(spark):
    # class sizes of two published splits: (S, NS) = (293, 153) and (96, 109)
    rows = [("imipenem", f"i{i}", 0) for i in range(293)] + [("imipenem", f"j{i}", 1) for i in range(153)]
    rows += [("meropenem", f"m{i}", 0) for i in range(96)] + [("meropenem", f"n{i}", 1) for i in range(109)]
    df = spark.createDataFrame(rows, "drug string, sample_id string, label int")
    q = {(r.drug, r.label): r.quota for r in S.class_quotas(df).collect()}
    assert q == {("imipenem", 0): 59, ("imipenem", 1): 31, ("meropenem", 0): 19, ("meropenem", 1): 22}
    split = S.stratified_holdout(df)
    counts = {(r.drug, r.split, r.label): r.n for r in split.groupBy("drug", "split", "label").agg(F.count("*").alias("n")).collect()}
    assert counts[("imipenem", "train", 0)] == 234 and counts[("imipenem", "train", 1)] == 122
    assert counts[("meropenem", "train", 0)] == 77 and counts[("meropenem", "train", 1)] == 87


def test_folds_are_balanced(spark):
    folder = sf_dir("sf0.01")
    folds = P.stratified_folds(spark, folder)
    sizes = folds.groupBy("drug", "fold").count().groupBy("drug").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count("*").alias("k")).collect()
    assert all(r.spread <= 1 and r.k == 5 for r in sizes)
    per_class = folds.groupBy("drug", "label", "fold").count().groupBy("drug", "label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in per_class)
    n_train = P.cv_training_rows(spark, folder).count()
    assert folds.count() == n_train


def test_loo_folds_cover_each_row_once(spark):
    folder = sf_dir("odd")
    loo = P.loo_folds(spark, folder)
    stats = loo.groupBy("drug").agg(F.count("*").alias("n"), F.min("fold").alias("lo"),
                                    F.max("fold").alias("hi"), F.count_distinct("fold").alias("d")).collect()
    for r in stats:
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n


def test_chi2_is_not_pearson(spark):
    # x=1 cells: (30 of class 1, 12 of class 0); x=0 cells: (50, 80)
    rows = [("d", "g", 172, 80, 42, 30)]
    df = spark.createDataFrame(rows, "drug string, gene string, n long, n1 long, k long, k1 long")
    score = FE.chi2_scores(df).collect()[0].chi2
    assert score == pytest.approx(10.481366, abs=1e-6)
