"""Evaluation queries over the prediction table (cross-validation and test scores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrflow.operators import metrics as M
from amrflow.sources.tables import read_table

KEYS = ["drug", "model", "split"]


def _preds(spark, root) -> DataFrame:
    return M.usable(read_table(spark, root, "predictions"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC per drug, model and split."""
    return M.roc_auc(_preds(spark, root), KEYS)


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1, accuracy and MCC per drug, model and split."""
    return M.binary_metrics(_preds(spark, root), KEYS)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts per drug, model and split."""
    return M.confusion(_preds(spark, root), KEYS)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class report with accuracy and averages on test rows."""
    test = _preds(spark, root).filter(F.col("split") == "test")
    return M.classification_report(test, ["drug", "model"])


def cv_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std of each metric over the CV folds."""
    cv = _preds(spark, root).filter(F.col("split") == "cv")
    return M.fold_metric_summary(cv, ["drug", "model"])


def pooled_oof_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics over all out-of-fold predictions pooled per drug and model."""
    cv = _preds(spark, root).filter(F.col("split") == "cv")
    return M.all_metrics(cv, ["drug", "model"]).select("drug", "model", "n_rows", "auc", "f1", "accuracy", "mcc")


def test_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Test scoreboard with mean CV AUC, six metrics and the winner per drug."""
    return M.scoreboard(read_table(spark, root, "predictions"))


def model_rank(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked within each drug by mean CV AUC (truncated average rank)."""
    cv = _preds(spark, root).filter(F.col("split") == "cv")
    return M.model_rank(cv, ["drug"])


def auc_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Difference in test AUC of every two models of a drug, with a 95 % interval that tells it from chance."""
    return M.auc_differences(read_table(spark, root, "predictions").filter("split = 'test'"))


def first_sample_per_class(spark: SparkSession, root: str) -> DataFrame:
    """One example test sample per drug and class."""
    return M.first_sample_per_class(read_table(spark, root, "predictions")).select("drug", "y", "sample_id")


# Shared SQL: usable rows, midranks (Mann-Whitney AUC) and confusion counts.
PREDICTIONS_SQL_PREFIX = r"""
WITH p AS (SELECT * FROM predictions WHERE score IS NOT NULL AND pred IS NOT NULL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY drug, model, split ORDER BY score)
            + (count(*) OVER (PARTITION BY drug, model, split, score) - 1) / 2.0 AS midrank,
            rank() OVER (PARTITION BY drug, model, split, fold ORDER BY score)
            + (count(*) OVER (PARTITION BY drug, model, split, fold, score) - 1) / 2.0 AS fold_midrank
  FROM p
),
auc_split AS (
  SELECT drug, model, split, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg,
         CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0 THEN
           (sum(midrank) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
           / (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0))::DOUBLE END AS auc
  FROM ranked GROUP BY drug, model, split
),
auc_fold AS (
  SELECT drug, model, split, fold,
         CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0 THEN
           (sum(fold_midrank) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
           / (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0))::DOUBLE END AS auc
  FROM ranked GROUP BY drug, model, split, fold
),
cm AS (
  SELECT drug, model, split, fold,
         count(*) FILTER (WHERE y = 0 AND pred = 0)::DOUBLE AS tn, count(*) FILTER (WHERE y = 0 AND pred = 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE y = 1 AND pred = 0)::DOUBLE AS fn, count(*) FILTER (WHERE y = 1 AND pred = 1)::DOUBLE AS tp,
         grouping(fold) AS whole_split
  FROM p GROUP BY GROUPING SETS ((drug, model, split, fold), (drug, model, split))
),
mt AS (
  SELECT drug, model, split, fold, whole_split, tn, fp, fn, tp,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
         (tp + tn) / (tp + tn + fp + fn) AS accuracy,
         CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
              THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc
  FROM cm
),
split_mt AS (SELECT * FROM mt WHERE whole_split = 1),
fold_mt AS (SELECT * FROM mt WHERE whole_split = 0)
"""

AUC_BY_SPLIT_SQL = PREDICTIONS_SQL_PREFIX + r"""
SELECT drug, model, split, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg, auc FROM auc_split
"""

THRESHOLD_METRICS_SQL = PREDICTIONS_SQL_PREFIX + r"""
SELECT drug, model, split, precision, recall, f1, accuracy, mcc FROM split_mt
"""

CONFUSION_COUNTS_SQL = PREDICTIONS_SQL_PREFIX + r"""
SELECT drug, model, split, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp FROM split_mt
"""

CLASS_REPORT_SQL = PREDICTIONS_SQL_PREFIX + r"""
, t AS (SELECT * FROM split_mt WHERE split = 'test'),
per_class AS (
  SELECT drug, model, '1' AS row_label, precision, recall, f1, tp + fn AS support, tp + fp + fn + tn AS n FROM t
  UNION ALL
  SELECT drug, model, '0',
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END,
         CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END,
         tn + fp, tp + fp + fn + tn FROM t
)
SELECT drug, model, row_label, precision, recall, f1, support::BIGINT AS support FROM per_class
UNION ALL
SELECT drug, model, 'accuracy', NULL, NULL, accuracy, (tp + fp + fn + tn)::BIGINT FROM t
UNION ALL
SELECT drug, model, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(n)::BIGINT FROM per_class GROUP BY drug, model
UNION ALL
SELECT drug, model, 'weighted avg', sum(precision * support) / any_value(n), sum(recall * support) / any_value(n),
       sum(f1 * support) / any_value(n), any_value(n)::BIGINT FROM per_class GROUP BY drug, model
"""

CV_FOLD_SUMMARY_SQL = PREDICTIONS_SQL_PREFIX + r"""
, long AS (
  SELECT f.drug, f.model, f.fold, a.auc, f.f1, f.recall, f.precision, f.accuracy, f.mcc
  FROM fold_mt f JOIN auc_fold a USING (drug, model, split, fold) WHERE f.split = 'cv'
),
u AS (UNPIVOT long ON auc, f1, recall, precision, accuracy, mcc INTO NAME metric VALUE value)
SELECT l.drug, l.model, m.metric, avg(u.value) AS mean, stddev_pop(u.value) AS std, count(u.value)::BIGINT AS n_folds
FROM (SELECT DISTINCT drug, model FROM long) l
CROSS JOIN (SELECT unnest(['auc', 'f1', 'recall', 'precision', 'accuracy', 'mcc']) AS metric) m
LEFT JOIN u ON u.drug = l.drug AND u.model = l.model AND u.metric = m.metric
GROUP BY l.drug, l.model, m.metric
"""

POOLED_OOF_SQL = PREDICTIONS_SQL_PREFIX + r"""
SELECT m.drug, m.model, (m.tp + m.tn + m.fp + m.fn)::BIGINT AS n_rows, a.auc, m.f1, m.accuracy, m.mcc
FROM split_mt m JOIN auc_split a USING (drug, model, split) WHERE split = 'cv'
"""

SCOREBOARD_SQL = PREDICTIONS_SQL_PREFIX + r"""
, cv AS (SELECT drug, model, avg(auc) AS cv_auc FROM auc_fold WHERE split = 'cv' AND fold BETWEEN 0 AND 4 GROUP BY ALL),
te AS (SELECT m.drug, m.model, a.auc, m.f1, m.recall, m.precision, m.accuracy, m.mcc
       FROM split_mt m JOIN auc_split a USING (drug, model, split) WHERE split = 'test'),
j AS (
  SELECT coalesce(cv.drug, te.drug) AS drug, coalesce(cv.model, te.model) AS model,
         round_even(cv_auc, 4) AS cv_auc, round_even(auc, 4) AS auc, round_even(f1, 4) AS f1,
         round_even(recall, 4) AS recall, round_even(precision, 4) AS precision,
         round_even(accuracy, 4) AS accuracy, round_even(mcc, 4) AS mcc
  FROM cv FULL JOIN te ON cv.drug = te.drug AND cv.model = te.model
)
SELECT *, (row_number() OVER (PARTITION BY drug ORDER BY auc DESC NULLS LAST,
             CASE model WHEN 'rf' THEN 1 WHEN 'lr' THEN 2 ELSE 3 END, model) = 1 AND auc IS NOT NULL) AS winner
FROM j
"""

MODEL_RANK_SQL = PREDICTIONS_SQL_PREFIX + r"""
, s AS (SELECT drug, model, avg(auc) AS score FROM auc_fold WHERE split = 'cv' AND fold IS NOT NULL GROUP BY ALL)
SELECT drug, model, score,
       floor(rank() OVER (PARTITION BY drug ORDER BY score DESC NULLS LAST)
             + (count(*) OVER (PARTITION BY drug, score) - 1) / 2.0)::BIGINT AS rank
FROM s
"""

FIRST_SAMPLE_PER_CLASS_SQL = r"""
SELECT drug, y, min(sample_id) AS sample_id FROM predictions WHERE split = 'test' GROUP BY drug, y
"""

# Every positive is compared with every negative.
AUC_DIFFERENCES_SQL = r"""
WITH scored AS (SELECT * FROM predictions WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score)),
matched AS (
  SELECT a.drug, a.model AS model_a, b.model AS model_b, a.sample_id, a.y, a.score AS a, b.score AS b
  FROM scored a JOIN scored b ON a.drug = b.drug AND a.sample_id = b.sample_id AND a.y = b.y AND a.model < b.model
),
shares AS (
  SELECT x.drug, x.model_a, x.model_b, x.sample_id, x.y,
         avg((sign(x.a - o.a) * (x.y - o.y) + 1) / 2) AS a, avg((sign(x.b - o.b) * (x.y - o.y) + 1) / 2) AS b
  FROM matched x JOIN matched o ON x.drug = o.drug AND x.model_a = o.model_a AND x.model_b = o.model_b AND x.y <> o.y
  GROUP BY ALL
),
pairs AS (
  SELECT drug, model_a, model_b, count(*) FILTER (y = 1) AS n_pos, count(*) FILTER (y = 0) AS n_neg,
         avg(a) FILTER (y = 1) AS auc_a, avg(b) FILTER (y = 1) AS auc_b, auc_a - auc_b AS diff,
         sqrt(var_samp(a - b) FILTER (y = 1) / n_pos + var_samp(a - b) FILTER (y = 0) / n_neg) AS se
  FROM shares GROUP BY drug, model_a, model_b
)
SELECT *, diff - 1.96 * se AS low, diff + 1.96 * se AS high FROM pairs WHERE n_pos >= 2 AND n_neg >= 2
"""
