"""Table profiles, frequency tables and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrflow.operators.cohort import drug_name


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null count and total rows, in one scan."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__n_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(cols)],
    )
    types = dict(df.dtypes)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"__nn_{i}").alias("non_null"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.explode(entries).alias("e"), "__n_rows").select(
        "e.column_name", "e.data_type",
        F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("__n_rows").cast("bigint").alias("n_rows"),
    )


def mlst_frequency(genomes: DataFrame) -> DataFrame:
    """Strain types by distinct genomes, most common first, with a 1-based rank.

    The rank window runs over the aggregated strain types, a small
    vocabulary, not over genome rows.
    """
    counts = (
        genomes.filter(F.col("mlst").isNotNull())
        .groupBy("mlst")
        .agg(F.count_distinct("sample_id").alias("n_genomes"))
    )
    w = Window.orderBy(F.col("n_genomes").desc(), F.col("mlst").asc())
    return counts.select(
        "mlst", F.col("n_genomes").cast("bigint"), F.row_number().over(w).cast("bigint").alias("rank")
    )


def cohort_distinct_counts(genomes: DataFrame, assays: DataFrame) -> DataFrame:
    """Distinct genomes, strain types, assayed samples, antibiotic spellings and drugs.

    Both tables are stacked into one narrow frame so that all distinct
    counts come out of a single aggregation without joining two results.
    """
    null = F.lit(None).cast("string")
    g = genomes.select(F.col("sample_id").alias("g"), F.col("mlst").alias("m"),
                       null.alias("a"), null.alias("ab"), null.alias("d"))
    a = assays.select(null.alias("g"), null.alias("m"), F.col("sample_id").alias("a"),
                      F.col("antibiotic").alias("ab"), drug_name(F.col("antibiotic")).alias("d"))
    both = g.unionByName(a)
    return both.agg(
        F.count_distinct("g").cast("bigint").alias("n_genomes"),
        F.count_distinct("m").cast("bigint").alias("n_mlst"),
        F.count_distinct("a").cast("bigint").alias("n_assay_samples"),
        F.count_distinct("ab").cast("bigint").alias("n_antibiotics"),
        F.count_distinct("d").cast("bigint").alias("n_drugs"),
    )


def approx_samples_per_drug(assays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct samples per drug, plus exact row counts.

    Sketches merge map-side, so the estimate stays one small state per drug
    however many rows a drug has.  ``rsd`` 0.01 keeps estimates well within
    5 % of the exact count.
    """
    d = drug_name(F.col("antibiotic"))
    return (
        assays.filter(F.col("antibiotic").isNotNull())
        .groupBy(d.alias("drug"))
        .agg(
            F.approx_count_distinct("sample_id", rsd).cast("double").alias("approx_samples"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        )
    )
