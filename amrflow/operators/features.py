"""Per-feature statistics of 0/1 gene features over training rows.

Features are gene presence flags; the matrix is never materialised densely.
Each statistic needs only, per (drug, gene), the number of training rows
carrying the gene (overall and per class), which a join of the sparse
presence table with the training rows and one aggregation provide.  Genes
absent from every training row still get their row through completion
against the bounded gene dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrflow.operators.grid import complete


def training_rows(preds: DataFrame, usable_samples: DataFrame, split: str = "cv", model: str = "lr") -> DataFrame:
    """``drug, sample_id, label``: distinct rows of one split and model with a usable hit file."""
    rows = (
        preds.filter((F.col("split") == split) & (F.col("model") == model))
        .select("drug", "sample_id", F.col("y").alias("label"))
        .distinct()
    )
    return rows.join(usable_samples.select("sample_id").distinct(), "sample_id", "left_semi")


def gene_counts(rows: DataFrame, presence: DataFrame, genes: DataFrame) -> DataFrame:
    """Per (drug, gene): ``k`` rows with the gene, ``k1`` of them label 1; ``n``, ``n1`` per drug."""
    per_drug = rows.groupBy("drug").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n1")
    )
    present = rows.join(presence, "sample_id").groupBy("drug", "gene").agg(
        F.count(F.lit(1)).alias("k"), F.count_if(F.col("label") == 1).alias("k1")
    )
    grid = complete(per_drug, genes.select("gene").distinct(), ["gene"])
    return grid.join(present, ["drug", "gene"], "left").select(
        "drug", "gene", "n", "n1",
        F.coalesce("k", F.lit(0)).alias("k"), F.coalesce("k1", F.lit(0)).alias("k1"),
    )


def standardize_stats(counts: DataFrame) -> DataFrame:
    """``drug, gene, mean, scale``: mean and population std (1 when 0) of each 0/1 feature."""
    mean = F.col("k") / F.col("n")
    std = F.sqrt(F.greatest(mean * (F.lit(1.0) - mean), F.lit(0.0)))
    return counts.select(
        "drug", "gene", mean.alias("mean"), F.when(std == 0, F.lit(1.0)).otherwise(std).alias("scale")
    )


def chi2_scores(counts: DataFrame) -> DataFrame:
    """Chi-square score summed over the gene-present cells, ranked per drug.

    ``obs_c`` = rows of class c carrying the gene, ``exp_c = T * n_c / n`` with
    ``T`` all rows carrying it; null when ``T`` is 0.  Rank 1 is the highest
    score, nulls last, ties by gene name.
    """
    t = F.col("k").cast("double")
    n, n1 = F.col("n").cast("double"), F.col("n1").cast("double")
    n0 = n - n1
    obs1, obs0 = F.col("k1").cast("double"), t - F.col("k1").cast("double")
    exp1, exp0 = t * n1 / n, t * n0 / n
    term1 = F.try_divide((obs1 - exp1) * (obs1 - exp1), exp1)
    term0 = F.try_divide((obs0 - exp0) * (obs0 - exp0), exp0)
    chi2 = F.when(t > 0, term1 + term0)
    scored = counts.select("drug", "gene", chi2.alias("chi2"))
    order = Window.partitionBy("drug").orderBy(F.col("chi2").desc_nulls_last(), F.col("gene").asc())
    return scored.withColumn("rank", F.row_number().over(order).cast("bigint"))


def chi2_top_k(scores: DataFrame, k: int = 100) -> DataFrame:
    return scores.filter(F.col("rank") <= k).select("drug", "gene", "rank")
