"""Model-ready frames: gene feature vectors, balanced weights, folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrflow.operators import splits as S
from amrflow.session import ensure_checkpoint_dir

# Gene universes larger than this do not fit the dense-vector feature space.
MAX_FEATURES = 100_000
# Rows per partition of cached modelling frames: iterative learners run one job
# per iteration, so tiny frames should not be split into many tiny tasks.
ROWS_PER_PARTITION = 50_000


def feature_genes(presence: DataFrame) -> list[str]:
    """The sorted gene universe (a bounded vocabulary) that indexes feature vectors."""
    genes = presence.select("gene").distinct()
    n = genes.count()
    if n > MAX_FEATURES:
        raise ValueError(f"{n} genes exceed the dense feature limit {MAX_FEATURES}")
    return [r.gene for r in genes.orderBy("gene").collect()]


def vectorize(rows: DataFrame, gene_sets: DataFrame, genes: list[str]) -> DataFrame:
    """Adds ``features``: a 0/1 vector over ``genes`` from each sample's gene set."""
    universe = F.array(*[F.lit(g) for g in genes]) if genes else F.array().cast("array<string>")
    with_sets = rows.join(gene_sets.select("sample_id", "genes"), "sample_id", "left").withColumn(
        "genes", F.coalesce("genes", F.array().cast("array<string>"))
    )
    flags = F.transform(universe, lambda g: F.array_contains(F.col("genes"), g).cast("double"))
    return with_sets.withColumn("features", array_to_vector(flags)).drop("genes")


def balanced_weights(rows: DataFrame, n_classes: int = 2) -> DataFrame:
    """Adds ``weight = n / (n_classes * n_c)`` per drug and label."""
    counts = rows.groupBy("drug", "label").agg(F.count(F.lit(1)).alias("_n_c"))
    n = F.sum("_n_c").over(Window.partitionBy("drug"))
    weights = counts.select("drug", "label", (n.cast("double") / (n_classes * F.col("_n_c"))).alias("weight"))
    return rows.join(F.broadcast(weights), ["drug", "label"])


@dataclass
class DrugData:
    """One drug's modelling frames, cached for the repeated fits of a search."""

    drug: str
    train: DataFrame          # sample_id, label, weight, fold, features
    test: DataFrame | None    # sample_id, label, features
    genes: list[str]


def drug_frames(spark: SparkSession, train_rows: DataFrame, test_rows: DataFrame | None,
                gene_sets: DataFrame, genes: list[str], k_folds: int = 5, seed: int = S.DEFAULT_SEED) -> list[DrugData]:
    """Per drug: vectorised training rows with weights and stratified folds, and test rows.

    Also makes sure the session has a (shared) checkpoint folder, which deep
    forests use to cut the lineage of their cached node ids.
    """
    ensure_checkpoint_dir(spark)
    folded = S.stratified_folds(train_rows, k_folds, seed)
    train = vectorize(balanced_weights(folded), gene_sets, genes)
    test = vectorize(test_rows, gene_sets, genes) if test_rows is not None else None
    drugs = [r.drug for r in train_rows.select("drug").distinct().orderBy("drug").collect()]
    out = []
    for d in drugs:
        tr = sized(train.filter(F.col("drug") == d).select(
            "sample_id", F.col("label").cast("double").alias("label"), "weight", "fold", "features"
        ))
        te = None
        if test is not None:
            te = sized(test.filter(F.col("drug") == d).select(
                "sample_id", F.col("label").cast("double").alias("label"), "features"
            ))
        out.append(DrugData(d, tr, te, genes))
    return out


def sized(df: DataFrame) -> DataFrame:
    """Cache ``df`` in about one partition per ``ROWS_PER_PARTITION`` rows."""
    n = df.count()
    return df.repartition(max(1, -(-n // ROWS_PER_PARTITION))).cache()
