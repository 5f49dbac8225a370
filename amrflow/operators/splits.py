"""Modelling datasets, stratified hold-out, folds and class weights.

Splits are deterministic for a seed without any driver-side random state:
rows are ordered inside their (drug, class) group by a seeded 64-bit hash of
the sample id, and numbered with the distributed ``position_within``.

* Hold-out: ``n_test = ceil(test_fraction * n)``; class quotas by largest
  remainder (ties to the larger class, then the smaller label); the first
  ``quota`` rows of each class in hash order are test rows.
* K folds: classes are laid one after another and dealt round-robin, so fold
  sizes differ by at most one and so do each class's counts across folds.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrflow.operators.indexing import position_within

DEFAULT_SEED = 42


def seeded_hash(col: str, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), F.col(col))


def dataset(labels: DataFrame, usable_files: DataFrame, gene_sets: DataFrame) -> DataFrame:
    """``drug, sample_id, label, genes``: labelled samples with a usable hit file.

    ``labels`` is one row per (sample_id, drug); ``usable_files`` lists the
    sample ids of usable hit files; ``gene_sets`` maps sample id to its
    sorted gene array (samples without genes get an empty array).
    """
    ds = labels.join(usable_files.select("sample_id").distinct(), "sample_id", "left_semi")
    return ds.join(gene_sets.select("sample_id", "genes"), "sample_id", "left").select(
        "drug", "sample_id", "label",
        F.coalesce("genes", F.array().cast("array<string>")).alias("genes"),
    )


def class_quotas(rows: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """``drug, label, n_c, quota``: test rows per class by largest remainder."""
    counts = rows.groupBy("drug", "label").agg(F.count(F.lit(1)).alias("n_c"))
    by_drug = Window.partitionBy("drug")
    n = F.sum("n_c").over(by_drug)
    # ceil(n * fraction) in exact integer arithmetic (0.2 * 15 is 3.0000000000000004 in floating point)
    frac = Fraction(test_fraction).limit_denominator(1_000_000)
    n_test = F.expr(f"(n * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")
    with_n = counts.withColumn("n", n).withColumn("n_test", n_test.cast("bigint"))
    prod = F.col("n_test") * F.col("n_c")
    with_base = with_n.withColumn("base", F.expr("(n_test * n_c) div n").cast("bigint")).withColumn(
        "rem", prod - F.col("base") * F.col("n")
    )
    leftover = F.col("n_test") - F.sum("base").over(by_drug)
    order = Window.partitionBy("drug").orderBy(F.col("rem").desc(), F.col("n_c").desc(), F.col("label").asc())
    ranked = with_base.withColumn("_r", F.row_number().over(order)).withColumn("_left", leftover)
    quota = F.col("base") + F.when(F.col("_r") <= F.col("_left"), 1).otherwise(0)
    return ranked.select("drug", "label", "n_c", quota.cast("bigint").alias("quota"))


def stratified_holdout(rows: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``split`` (``test``/``train``) to one row per (drug, sample_id)."""
    quotas = class_quotas(rows, test_fraction).select("drug", "label", "quota")
    hashed = rows.withColumn("_h", seeded_hash("sample_id", seed))
    numbered = position_within(hashed, ["drug", "label"], ["_h", "sample_id"], name="_pos")
    return numbered.join(F.broadcast(quotas), ["drug", "label"]).withColumn(
        "split", F.when(F.col("_pos") < F.col("quota"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_pos", "quota")


def class_counts_by_split(split_rows: DataFrame) -> DataFrame:
    """Rows per (drug, split, label), with zeros for a class absent from a split."""
    classes = split_rows.select("drug", "label").distinct()
    cells = classes.select("drug", F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"), "label")
    counts = split_rows.groupBy("drug", "split", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    return cells.join(counts, ["drug", "split", "label"], "left").select(
        "drug", "split", "label", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``fold`` in ``0..k-1`` to one row per (drug, sample_id)."""
    counts = rows.groupBy("drug", "label").agg(F.count(F.lit(1)).alias("n_c"))
    earlier = Window.partitionBy("drug").orderBy("label").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("n_c").over(earlier), F.lit(0))).select(
        "drug", "label", "_offset"
    )
    hashed = rows.withColumn("_h", seeded_hash("sample_id", seed))
    numbered = position_within(hashed, ["drug", "label"], ["_h", "sample_id"], name="_pos")
    return numbered.join(F.broadcast(offsets), ["drug", "label"]).withColumn(
        "fold", ((F.col("_offset") + F.col("_pos")) % k).cast("int")
    ).drop("_h", "_pos", "_offset")


def loo_folds(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``fold`` = 0..n-1 per drug: one held-out row per fold."""
    hashed = rows.withColumn("_h", seeded_hash("sample_id", seed))
    return position_within(hashed, ["drug"], ["_h", "sample_id"], name="fold").drop("_h")


def class_weights(rows: DataFrame, n_classes: int = 2) -> DataFrame:
    """Balanced weights ``n / (n_classes * n_c)`` per (drug, label)."""
    counts = rows.groupBy("drug", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    n = F.sum("n_rows").over(Window.partitionBy("drug"))
    return counts.select(
        "drug", "label", F.col("n_rows").cast("bigint"),
        (n.cast("double") / (F.lit(float(n_classes)) * F.col("n_rows"))).alias("weight"),
    )


def drugs_with_min_rows(rows: DataFrame, min_rows: int = 50) -> DataFrame:
    """Drugs with at least ``min_rows`` dataset rows: ``drug, n_rows, n_ns``."""
    agg = rows.groupBy("drug").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("n_ns"),
    )
    return agg.filter(F.col("n_rows") >= min_rows)
