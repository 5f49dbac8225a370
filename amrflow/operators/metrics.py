"""Evaluation metrics as plain aggregations over prediction tables.

Inputs are long prediction tables with the true class ``y`` (1 = positive),
a ``score`` (probability of class 1) and a predicted class ``pred``; any
columns may serve as group keys (drug, model, split, fold, candidate, ...).

* ROC AUC is exact (Mann-Whitney, ties count one half): rows are first
  reduced to one row per distinct score and group, and negatives are
  accumulated within bands of scores first, so no task sorts a whole group.
* Threshold metrics derive from the four confusion counts of one pass;
  undefined ratios are 0 and MCC is computed in floating point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["auc", "f1", "recall", "precision", "accuracy", "mcc"]


def usable(preds: DataFrame) -> DataFrame:
    """Rows with both a score and a predicted class."""
    return preds.filter(F.col("score").isNotNull() & F.col("pred").isNotNull())


def score_band(score: Column) -> Column:
    """Scores to the nearest thousandth; a lower score never lies in a higher band."""
    return F.bround(score.cast("double"), 3)


def _wins(rows: DataFrame, keys: list[str], order: str, ties: float) -> DataFrame:
    """Per group: positives, negatives and ``_w``, the wins of positives over negatives earlier in ``order``.

    Negatives of the same row count ``ties``.
    """
    below = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.sum("_neg").over(below), F.lit(0)) + F.col("_neg") * ties
    return rows.withColumn("_w", F.col("_w") + F.col("_pos") * beaten).groupBy(*keys).agg(
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"), F.sum("_w").alias("_w"))


def roc_auc(preds: DataFrame, keys: list[str], score: str = "score", label: str = "y") -> DataFrame:
    """``keys + [n_pos, n_neg, auc]``; auc null when a class is absent."""
    y = F.col(label)
    # wins within a band of scores, then between bands: a single group's scores spread over many tasks
    per_score = preds.groupBy(*keys, score).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"), F.lit(0.0).alias("_w")
    ).withColumn("_band", score_band(F.col(score)))
    per_band = _wins(per_score, [*keys, "_band"], score, ties=0.5)
    agg = _wins(per_band, keys, "_band", ties=0.0).select(
        *keys, F.col("_pos").cast("bigint").alias("n_pos"), F.col("_neg").cast("bigint").alias("n_neg"), "_w")
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    auc = F.when(pairs > 0, F.col("_w") / pairs)
    return agg.select(*keys, "n_pos", "n_neg", auc.alias("auc"))


def auc_differences(preds: DataFrame, group: str = "drug") -> DataFrame:
    """Difference in AUC of every two models of a group on the samples both score, with a 95 % interval.

    The standard error is that of correlated ROC curves: it comes from each
    sample's share, the part of the other class that a model orders rightly
    against it (ties half).  Samples without a score, or whose two rows
    disagree about the class, take no part; pairs with fewer than two samples
    of either class have no row.
    """
    keys, n = [group, "model_a", "model_b"], {1: "n_pos", 0: "n_neg"}
    scored = preds.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    a, b = (scored.select(group, "sample_id", "y", F.col("model").alias(f"model_{s}"), F.col("score").alias(s)) for s in "ab")
    both = a.join(b, [group, "sample_id", "y"]).filter("model_a < model_b")
    sides = both.select(*keys, "sample_id", "y", F.explode(F.create_map(F.lit("a"), "a", F.lit("b"), "b")).alias("side", "score"))
    banded = sides.withColumn("band", score_band(F.col("score")))

    place = [*keys, "side", "band"]
    bands = banded.groupBy(*place).agg(*(F.count_if(F.col("y") == y).alias(f"in_{y}") for y in n))
    curve = Window.partitionBy(*keys, "side")
    earlier = curve.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("*", *(F.coalesce(F.sum(f"in_{y}").over(earlier), F.lit(0)).alias(f"before_{y}") for y in n),
                         *(F.sum(f"in_{y}").over(curve).alias(n[y]) for y in n)).filter("n_pos >= 2 and n_neg >= 2")

    up, down = (Window.partitionBy(*place).orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                for o in (F.col("score"), F.col("score").desc()))
    counted = banded.select("*", *(F.count_if(F.col("y") == y).over(w).alias(f"{name}_{y}")
                                   for y in n for name, w in (("up", up), ("down", down)))).join(bands, place)
    # a tied sample is counted from below and from above, so the mean of both counts it half
    under = {y: F.col(f"before_{y}") + (F.col(f"up_{y}") + F.col(f"in_{y}") - F.col(f"down_{y}")) / 2 for y in n}
    share = F.when(F.col("y") == 1, under[0] / F.col("n_neg")).otherwise(1 - under[1] / F.col("n_pos"))
    shares = counted.withColumn("share", share).groupBy(*keys, "sample_id", "y", "n_pos", "n_neg").agg(
        *(F.max(F.when(F.col("side") == s, F.col("share"))).alias(s) for s in "ab"))
    spread = {y: F.var_samp(F.when(F.col("y") == y, F.col("a") - F.col("b"))) for y in n}
    result = shares.groupBy(*keys, "n_pos", "n_neg").agg(
        *(F.avg(F.when(F.col("y") == 1, F.col(s))).alias(f"auc_{s}") for s in "ab"),
        F.sqrt(spread[1] / F.col("n_pos") + spread[0] / F.col("n_neg")).alias("se"))
    diff = F.col("auc_a") - F.col("auc_b")
    return result.select(*keys, "n_pos", "n_neg", "auc_a", "auc_b", diff.alias("diff"), "se",
                         (diff - 1.96 * F.col("se")).alias("low"), (diff + 1.96 * F.col("se")).alias("high"))


def confusion(preds: DataFrame, keys: list[str], label: str = "y", pred: str = "pred") -> DataFrame:
    """``keys + [tn, fp, fn, tp]`` in one pass."""
    y, p = F.col(label), F.col(pred)
    return preds.groupBy(*keys).agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def threshold_metrics(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """Precision, recall, F1, accuracy and MCC from confusion counts (as doubles)."""
    tp, fp, fn, tn = (c.cast("double") for c in (tp, fp, fn, tn))
    n = tp + fp + fn + tn
    denom = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return {
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        "accuracy": _ratio(tp + tn, n),
        "mcc": _ratio(tp * tn - fp * fn, denom),
    }


def binary_metrics(preds: DataFrame, keys: list[str]) -> DataFrame:
    c = confusion(preds, keys)
    m = threshold_metrics(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return c.select(*keys, *[m[k].alias(k) for k in ["precision", "recall", "f1", "accuracy", "mcc"]])


def all_metrics(preds: DataFrame, keys: list[str]) -> DataFrame:
    """AUC and the threshold metrics per group, with ``n_rows``."""
    c = confusion(preds, keys)
    m = threshold_metrics(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    thr = c.select(
        *keys,
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("bigint").alias("n_rows"),
        *[m[k].alias(k) for k in ["f1", "recall", "precision", "accuracy", "mcc"]],
    )
    auc = roc_auc(preds, keys).select(*keys, "auc")
    return thr.join(auc, keys, "left")


def classification_report(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Per-class P/R/F1/support, accuracy, macro and weighted averages per group."""
    c = confusion(preds, keys)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ["tp", "fp", "fn", "tn"])
    n = tp + fp + fn + tn
    p1, r1, f1_1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)
    null = F.lit(None).cast("double")

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, n), _ratio(r0 * s0 + r1 * s1, n),
            _ratio(f1_0 * s0 + f1_1 * s1, n), n),
    )
    return c.select(*keys, F.explode(rows).alias("r")).select(
        *keys, "r.row_label", "r.precision", "r.recall", "r.f1", "r.support"
    )


def fold_metric_summary(preds: DataFrame, keys: list[str], fold: str = "fold") -> DataFrame:
    """Mean and population std over folds of each metric, skipping undefined folds.

    Rows without a fold number belong to no fold and are left out.
    """
    per_fold = all_metrics(preds.filter(F.col(fold).isNotNull()), keys + [fold])
    long = per_fold.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS
        ])).alias("mv"),
    ).select(*keys, "mv.metric", "mv.value")
    return long.groupBy(*keys, "metric").agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.count("value").cast("bigint").alias("n_folds"),
    )


def mean_fold_auc(preds: DataFrame, keys: list[str], fold: str = "fold") -> DataFrame:
    """Mean over folds of per-fold AUC (undefined folds skipped): ``keys + [score]``."""
    per_fold = roc_auc(preds.filter(F.col(fold).isNotNull()), keys + [fold])
    return per_fold.groupBy(*keys).agg(F.avg("auc").alias("score"))


def truncated_average_rank(value: Column, partition: list[str], descending: bool = True) -> Column:
    """Floor of the average 1-based position of tied values; nulls rank last.

    Tied values (nulls tie with nulls) share ``floor(first + (ties - 1) / 2)``.
    Partitions are groups of an aggregated table (e.g. genes of a drug).
    """
    order = value.desc_nulls_last() if descending else value.asc_nulls_last()
    first = F.rank().over(Window.partitionBy(*partition).orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*partition, value))
    return F.floor(first + (ties - 1) / 2).cast("bigint")


def model_rank(preds: DataFrame, keys: list[str], model: str = "model") -> DataFrame:
    scores = mean_fold_auc(preds, keys + [model])
    return scores.select(*keys, model, "score", truncated_average_rank(F.col("score"), keys).alias("rank"))


# Model families in tie-break order for picking a winner; others follow alphabetically.
WINNER_PRIORITY = ["rf", "lr"]


def scoreboard(preds: DataFrame, digits: int = 4) -> DataFrame:
    """Per drug and model: mean CV AUC, test metrics (rounded) and the winner."""
    cv = usable(preds).filter(F.col("split") == "cv")
    test = usable(preds).filter(F.col("split") == "test")
    cv_auc = mean_fold_auc(cv.filter(F.col("fold").between(0, 4)), ["drug", "model"]).withColumnRenamed("score", "cv_auc")
    return rank_scoreboard(cv_auc, test, digits)


def rank_scoreboard(cv_auc: DataFrame, test: DataFrame, digits: int = 4) -> DataFrame:
    """Join ``drug, model, cv_auc`` with the test metrics of ``test`` predictions and mark the winner.

    The winner of a drug has the highest test AUC; ties go to the family
    earlier in ``WINNER_PRIORITY``, then to the model name.
    """
    tm = all_metrics(test, ["drug", "model"]).drop("n_rows")
    joined = cv_auc.join(tm, ["drug", "model"], "full")
    names = ["cv_auc", "auc", "f1", "recall", "precision", "accuracy", "mcc"]
    rounded = joined.select("drug", "model", *[F.bround(F.col(c), digits).alias(c) for c in names])
    pos = F.array_position(F.array(*[F.lit(m) for m in WINNER_PRIORITY]), F.col("model"))
    prio = F.when(pos > 0, pos).otherwise(F.lit(len(WINNER_PRIORITY) + 1))
    w = Window.partitionBy("drug").orderBy(F.col("auc").desc_nulls_last(), prio, F.col("model"))
    return rounded.withColumn(
        "winner", (F.row_number().over(w) == 1) & F.col("auc").isNotNull()
    )


def first_sample_per_class(preds: DataFrame) -> DataFrame:
    """Smallest test sample id per drug and class (any model)."""
    return (
        preds.filter(F.col("split") == "test")
        .groupBy("drug", "y")
        .agg(F.min("sample_id").alias("sample_id"))
    )
