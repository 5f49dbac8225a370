"""Genes that go with resistance within strain types, not merely with a resistant strain.

Related genomes share most of their genes, so a gene of a resistant strain
looks linked to resistance without causing it.  Each gene is therefore tested
within strain types and the evidence added up over them
(Cochran-Mantel-Haenszel).  Strain types that lack the gene say nothing about
it, so only cells that hold a carrier are counted and no dense table is made.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@F.pandas_udf(DoubleType())
def _chi2_tail(statistic: pd.Series) -> pd.Series:
    """Chance of a larger chi-square value with one degree of freedom."""
    return statistic.map(lambda x: math.erfc(math.sqrt(x / 2)))


def adjusted_p_values(rows: DataFrame, group: str, p: str = "p_value", name: str = "q_value") -> DataFrame:
    """Add Benjamini-Hochberg ``name`` over the non-null ``p`` of each group."""
    descending = Window.partitionBy(group).orderBy(F.col(p).desc_nulls_last())
    tests = F.count(p).over(Window.partitionBy(group))
    scaled = rows.withColumn("_scaled", F.col(p) * tests / (tests - F.row_number().over(descending) + 1))
    lowest = F.min("_scaled").over(descending.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return scaled.withColumn(name, F.when(F.col(p).isNotNull(), F.least(lowest, F.lit(1.0)))).drop("_scaled")


def gene_associations(samples: DataFrame, presence: DataFrame) -> DataFrame:
    """``drug, gene, n_with, n_ns, odds_ratio, p_value, q_value`` for every gene found in a drug's samples.

    ``samples`` holds ``drug, sample_id, label, stratum``, one row per drug and
    sample; ``presence`` distinct ``sample_id, gene``.  ``p_value`` is null if
    no stratum varies in both gene and label, ``odds_ratio`` if no stratum has
    both a susceptible carrier and a resistant sample without the gene.
    """
    strata = samples.groupBy("drug", "stratum").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("label").cast("double").alias("ns"))
    cells = samples.join(presence, "sample_id").groupBy("drug", "stratum", "gene").agg(
        F.count(F.lit(1)).alias("carriers"), F.sum("label").alias("hits"))
    n, ns, carriers, hits = (F.col(c) for c in ("n", "ns", "carriers", "hits"))
    variance = F.when(n > 1, carriers * (n - carriers) * ns * (n - ns) / (n * n * (n - 1)))
    tested = cells.join(strata, ["drug", "stratum"]).groupBy("drug", "gene").agg(
        F.sum("carriers").alias("n_with"), F.sum("hits").alias("n_ns"),
        F.sum(hits * (n - carriers - ns + hits) / n).alias("agree"),
        F.sum((carriers - hits) * (ns - hits) / n).alias("differ"),
        F.sum(hits - carriers * ns / n).alias("excess"), F.coalesce(F.sum(variance), F.lit(0.0)).alias("variance"))
    varies = F.col("variance") > 0
    statistic = F.when(varies, F.col("excess") * F.col("excess") / F.col("variance")).otherwise(0.0)
    return adjusted_p_values(tested.select(
        "drug", "gene", "n_with", "n_ns", F.when(F.col("differ") > 0, F.col("agree") / F.col("differ")).alias("odds_ratio"),
        F.when(varies, _chi2_tail(statistic)).alias("p_value")), "drug")
