"""Cohort curation: genome and assay filters, labels, guards and reports.

The study cohort is built in stages, each a plain DataFrame filter or join:

1. kept genomes: strain scheme, assembly quality and completeness;
2. cohort assays: assays of kept genomes with MIC units, lab evidence and
   the CLSI standard; carbapenem assays: antibiotic name ends in ``enem``;
3. geographic hold-out: genomes from one region are set aside;
4. labels: three-level phenotypes collapse to Non-Susceptible (1) and
   Susceptible (0); anything else is reported by a guard, never guessed.

Genome membership is always a semi-join against a per-sample flag table, so
repeated genome records never multiply assay rows, and a null location is a
modelling genome rather than being silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrflow.functions import first_line

NON_SUSCEPTIBLE = "Non-Susceptible"
SUSCEPTIBLE = "Susceptible"
# Phenotypes that collapse to Non-Susceptible, and the one that stays Susceptible.
NS_PHENOTYPES = ["Resistant", "Intermediate"]
S_PHENOTYPES = ["Susceptible"]
KNOWN_PHENOTYPES = NS_PHENOTYPES + S_PHENOTYPES
# Carbapenems reported by the censoring summary, one row each even when untested.
CARBAPENEMS = ["imipenem", "meropenem", "ertapenem", "doripenem"]


@dataclass(frozen=True)
class CohortRules:
    """Selection rules of the study cohort (all comparisons exact, as stored)."""

    strain_scheme: str = "SchemeP"
    quality: str = "Good"
    min_completeness: float = 95.0
    unit: str = "mg/L"
    evidence: str = "Laboratory Method"
    standards: tuple[str, ...] = ("CLSI", "clsi")
    drug_suffix: str = "enem"
    holdout_prefix: str = "India"


DEFAULT_RULES = CohortRules()


def binary_label(phenotype: Column) -> Column:
    return (
        F.when(phenotype.isin(NS_PHENOTYPES), F.lit(NON_SUSCEPTIBLE))
        .when(phenotype.isin(S_PHENOTYPES), F.lit(SUSCEPTIBLE))
        .otherwise(F.lit(None).cast("string"))
    )


def label_code(phenotype: Column) -> Column:
    return (
        F.when(phenotype.isin(NS_PHENOTYPES), F.lit(1))
        .when(phenotype.isin(S_PHENOTYPES), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def drug_name(antibiotic: Column) -> Column:
    """Normalised drug name: trimmed and lower-cased."""
    return F.lower(F.trim(antibiotic))


def genome_flags(genomes: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """One row per sample: ``kept`` (any record qualifies) and ``holdout``.

    Null completeness, null quality and null strain type fail the test; a
    null location is not hold-out.
    """
    qualifies = (
        F.col("mlst").contains(rules.strain_scheme)
        & (F.col("genome_quality") == rules.quality)
        & (F.col("checkm_completeness") >= rules.min_completeness)
    )
    holdout = F.col("geographic_location").startswith(rules.holdout_prefix)
    return genomes.groupBy("sample_id").agg(
        F.bool_or(F.coalesce(qualifies, F.lit(False))).alias("kept"),
        F.bool_or(F.coalesce(holdout, F.lit(False))).alias("holdout"),
    )


def cohort_genomes(genomes: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    return genome_flags(genomes, rules).filter("kept").select("sample_id")


def cohort_assays(genomes: DataFrame, assays: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Assays of kept genomes with the MIC unit, lab evidence and standard."""
    kept = genome_flags(genomes, rules).filter("kept").select("sample_id")
    cond = (
        (F.col("measurement_unit") == rules.unit)
        & (F.col("evidence") == rules.evidence)
        & F.col("testing_standard").isin(list(rules.standards))
    )
    return assays.filter(F.coalesce(cond, F.lit(False))).join(kept, "sample_id", "left_semi")


def carbapenem_assays(genomes: DataFrame, assays: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Cohort assays whose stored antibiotic name ends with the drug suffix."""
    cond = F.coalesce(F.col("antibiotic").endswith(rules.drug_suffix), F.lit(False))
    return cohort_assays(genomes, assays, rules).filter(cond)


def holdout_split(genomes: DataFrame, assays: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Carbapenem cohort assays with a ``holdout`` flag for hold-out genomes."""
    flags = genome_flags(genomes, rules).select("sample_id", "holdout")
    return carbapenem_assays(genomes, assays, rules).join(flags, "sample_id", "left").withColumn(
        "holdout", F.coalesce("holdout", F.lit(False))
    )


def modelling_assays(genomes: DataFrame, assays: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Carbapenem cohort assays of genomes outside the hold-out."""
    modelling = genome_flags(genomes, rules).filter("kept AND NOT holdout").select("sample_id")
    cond = (
        (F.col("measurement_unit") == rules.unit)
        & (F.col("evidence") == rules.evidence)
        & F.col("testing_standard").isin(list(rules.standards))
        & F.col("antibiotic").endswith(rules.drug_suffix)
    )
    return assays.filter(F.coalesce(cond, F.lit(False))).join(modelling, "sample_id", "left_semi")


def holdout_assays(genomes: DataFrame, assays: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Carbapenem cohort assays of hold-out genomes (kept apart for later validation)."""
    return holdout_split(genomes, assays, rules).filter("holdout").drop("holdout")


def labelled_rows(modelling: DataFrame) -> DataFrame:
    """Modelling rows with a known phenotype: adds ``drug``, ``label``, ``binary_label``."""
    p = F.col("resistant_phenotype")
    return modelling.filter(p.isin(KNOWN_PHENOTYPES)).select(
        "*",
        drug_name(F.col("antibiotic")).alias("drug"),
        label_code(p).alias("label"),
        binary_label(p).alias("binary_label"),
    )


def label_collapse(assays: DataFrame) -> DataFrame:
    p = F.col("resistant_phenotype")
    return assays.select("assay_id", binary_label(p).alias("binary_label"), label_code(p).alias("label_code"))


def modelling_table(modelling: DataFrame) -> DataFrame:
    """The curated modelling table: known phenotypes with their binary label."""
    p = F.col("resistant_phenotype")
    return modelling.filter(p.isin(KNOWN_PHENOTYPES)).select(
        "sample_id", "genome_name", "antibiotic", "measurement", "measurement_sign",
        "measurement_value", "evidence", "resistant_phenotype", binary_label(p).alias("binary_label"),
    )


def censoring_summary(modelling: DataFrame, drugs: list[str] | None = None) -> DataFrame:
    """Per listed drug: counts of each measurement sign, rows and distinct samples.

    ``<`` and null signs enter only the row total.  Every listed drug gets a
    row, with zeros when it was never tested.
    """
    drugs = drugs or CARBAPENEMS
    spark = modelling.sparkSession
    dim = spark.createDataFrame([(d,) for d in drugs], "antibiotic string")
    sign = F.col("measurement_sign")
    agg = modelling.groupBy("antibiotic").agg(
        F.count_if(sign == "=").alias("n_eq"),
        F.count_if(sign == "<=").alias("n_le"),
        F.count_if(sign == ">").alias("n_gt"),
        F.count_if(sign == ">=").alias("n_ge"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sample_id").alias("n_samples"),
    )
    cols = ["n_eq", "n_le", "n_gt", "n_ge", "n_rows", "n_samples"]
    return dim.join(agg, "antibiotic", "left").select(
        "antibiotic", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def phenotype_coverage(modelling: DataFrame) -> DataFrame:
    """Per antibiotic: rows, rows with phenotype / MIC, samples, phenotype distribution."""
    p = F.col("resistant_phenotype")
    totals = modelling.groupBy("antibiotic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(p).alias("n_phenotype"),
        F.count("measurement_value").alias("n_mic"),
        F.count_distinct("sample_id").alias("n_samples"),
    )
    # The distribution is keyed by distinct phenotype texts: a small vocabulary per drug.
    per_value = modelling.filter(p.isNotNull()).groupBy("antibiotic", "resistant_phenotype").count()
    dist = per_value.groupBy("antibiotic").agg(
        F.map_from_entries(F.collect_list(F.struct("resistant_phenotype", F.col("count").cast("bigint")))).alias("distribution")
    )
    return totals.join(dist, "antibiotic", "left").select(
        "antibiotic",
        F.col("n_rows").cast("bigint"),
        F.col("n_phenotype").cast("bigint"),
        F.col("n_mic").cast("bigint"),
        F.col("n_samples").cast("bigint"),
        F.coalesce("distribution", F.create_map().cast("map<string,bigint>")).alias("distribution"),
    )


def label_guard_violations(modelling: DataFrame) -> DataFrame:
    """Non-null phenotype texts that map to no label, with their row counts."""
    p = F.col("resistant_phenotype")
    return (
        modelling.filter(p.isNotNull() & ~p.isin(KNOWN_PHENOTYPES))
        .groupBy("resistant_phenotype")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


def collapse_summary(modelling: DataFrame) -> DataFrame:
    """Per antibiotic: S, NS (of which R and I), total, percentages (1 dp), samples."""
    p = F.col("resistant_phenotype")
    agg = modelling.filter(p.isin(KNOWN_PHENOTYPES)).groupBy("antibiotic").agg(
        F.count_if(p.isin(S_PHENOTYPES)).alias("n_s"),
        F.count_if(p.isin(NS_PHENOTYPES)).alias("n_ns"),
        F.count_if(p == "Resistant").alias("n_r"),
        F.count_if(p == "Intermediate").alias("n_i"),
        F.count_distinct("sample_id").alias("n_samples"),
    )
    total = F.col("n_s") + F.col("n_ns")
    return agg.select(
        "antibiotic",
        F.col("n_s").cast("bigint"),
        F.col("n_ns").cast("bigint"),
        F.col("n_r").cast("bigint"),
        F.col("n_i").cast("bigint"),
        total.cast("bigint").alias("n_total"),
        F.bround(F.try_divide(F.col("n_s") * 100.0, total), 1).alias("pct_s"),
        F.bround(F.try_divide(F.col("n_ns") * 100.0, total), 1).alias("pct_ns"),
        F.col("n_samples").cast("bigint"),
    )


def first_wins_labels(labelled: DataFrame) -> DataFrame:
    """One label per (sample, drug): the row with the smallest assay id wins.

    ``min_by`` is a partial aggregate, so a drug holding a large share of
    all rows is reduced before the shuffle instead of being sorted in one
    window partition.
    """
    first = labelled.groupBy("sample_id", "drug").agg(
        F.min_by(F.struct("assay_id", "label"), F.col("assay_id")).alias("w")
    )
    return first.select("sample_id", "drug", "w.assay_id", "w.label")


def label_conflicts(labelled: DataFrame) -> DataFrame:
    """(sample, drug) pairs carrying both labels, with the label that is kept."""
    agg = labelled.groupBy("sample_id", "drug").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("label").alias("n_ns"),
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
        F.min_by("label", F.col("assay_id")).alias("kept_label"),
    )
    return agg.filter(F.col("lo") != F.col("hi")).select(
        "sample_id", "drug",
        F.col("n_rows").cast("bigint"),
        F.col("n_ns").cast("bigint"),
        F.col("kept_label").cast("int"),
    )


def cohort_attrition(labelled: DataFrame, failures: DataFrame) -> DataFrame:
    """Modelling rows per drug (as stored) and label, split by download failure.

    A genome failed when its id appears in the failure log exactly as text.
    """
    failed_ids = failures.select("sample_id").distinct().withColumn("failed", F.lit(True))
    flagged = labelled.join(failed_ids, "sample_id", "left").withColumn(
        "failed", F.coalesce("failed", F.lit(False))
    )
    return flagged.groupBy(F.col("antibiotic").alias("drug"), "failed", "binary_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("sample_id").cast("bigint").alias("n_samples"),
    )


def failed_id_list(failures: DataFrame) -> DataFrame:
    """Each failed id once, with the smallest first error line and its report count."""
    return failures.groupBy("sample_id").agg(
        F.min(first_line("log")).alias("error"),
        F.count(F.lit(1)).cast("bigint").alias("n_reports"),
    )
