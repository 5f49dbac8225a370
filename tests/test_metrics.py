"""Metric queries against their SQL statements, golden confusion matrices, laws."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from amrflow.operators import metrics as M
from amrflow.plans import metrics as P
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (P.roc_auc, P.AUC_BY_SPLIT_SQL),
    (P.binary_metrics, P.THRESHOLD_METRICS_SQL),
    (P.confusion_matrix, P.CONFUSION_COUNTS_SQL),
    (P.classification_report, P.CLASS_REPORT_SQL),
    (P.cv_metric_summary, P.CV_FOLD_SUMMARY_SQL),
    (P.pooled_oof_metrics, P.POOLED_OOF_SQL),
    (P.test_scoreboard, P.SCOREBOARD_SQL),
    (P.model_rank, P.MODEL_RANK_SQL),
    (P.first_sample_per_class, P.FIRST_SAMPLE_PER_CLASS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, sf):
    folder = sf_dir(sf)
    assert_same_rows(query(spark, folder), sql, folder)


# Published confusion counts (tn, fp, fn, tp) and the metrics they imply, 4 dp.
GOLDEN = [
    ((55, 4, 8, 23), dict(f1=0.7931, recall=0.7419, precision=0.8519, accuracy=0.8667, mcc=0.6990)),
    ((52, 7, 3, 28), dict(f1=0.8485, recall=0.9032, precision=0.8000, accuracy=0.8889, mcc=0.7648)),
    ((16, 3, 1, 21), dict(f1=0.9130, recall=0.9545, precision=0.8750, accuracy=0.9024, mcc=0.8064)),
    ((16, 3, 2, 20), dict(f1=0.8889, recall=0.9091, precision=0.8696, accuracy=0.8780, mcc=0.7548)),
]


def _rows_from_counts(key, tn, fp, fn, tp):
    out = []
    for y, p, n in [(0, 0, tn), (0, 1, fp), (1, 0, fn), (1, 1, tp)]:
        out += [(key, y, p, 0.5)] * n
    return out


def test_golden_confusion_metrics(spark):
    rows = []
    for i, (counts, _) in enumerate(GOLDEN):
        rows += _rows_from_counts(f"g{i}", *counts)
    df = spark.createDataFrame(rows, "g string, y int, pred int, score double")
    got = {r.g: r for r in M.binary_metrics(df, ["g"]).collect()}
    for i, (_, expected) in enumerate(GOLDEN):
        for k, v in expected.items():
            assert round(got[f"g{i}"][k], 4) == pytest.approx(v, abs=1e-9), (i, k)


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_brute_force_ties_and_negation(spark):
    rnd = random.Random(7)
    rows = [("a", rnd.choice([0, 1]), round(rnd.random(), 1)) for _ in range(300)]
    rows += [("tie", 0, 1.0), ("tie", 1, 1.0), ("one", 1, 0.3), ("one", 1, 0.2)]
    df = spark.createDataFrame(rows, "g string, y int, score double")
    got = {r.g: r.auc for r in M.roc_auc(df, ["g"]).collect()}
    for g in ["a", "tie", "one"]:
        expected = _brute_auc([(s, y) for gg, y, s in rows if gg == g])
        if expected is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(expected)
    assert got["tie"] == 0.5
    neg = {r.g: r.auc for r in M.roc_auc(df.withColumn("score", -F.col("score")), ["g"]).collect()}
    assert neg["a"] == pytest.approx(1 - got["a"])


def test_undefined_metrics_are_zero(spark):
    df = spark.createDataFrame([("g", 0, 0, 0.1), ("g", 1, 0, 0.2)], "g string, y int, pred int, score double")
    r = M.binary_metrics(df, ["g"]).collect()[0]
    assert (r.precision, r.f1, r.mcc) == (0.0, 0.0, 0.0)


def test_truncated_average_rank_ties(spark):
    # 37 distinct values, one tiny value, then 62 exact zeros
    values = [float(100 - i) for i in range(37)] + [1e-12] + [0.0] * 62
    df = spark.createDataFrame([("d", f"g{i:03d}", v) for i, v in enumerate(values)], "d string, gene string, v double")
    ranks = df.select("gene", "v", M.truncated_average_rank(F.col("v"), ["d"]).alias("rank")).collect()
    assert {r.rank for r in ranks if r.v == 0.0} == {69}
    assert [r.rank for r in ranks if r.v == 1e-12] == [38]
