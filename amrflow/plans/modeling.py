"""Modelling preparation queries: datasets, splits, folds, weights, feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrflow.operators import cohort as C
from amrflow.operators import features as FE
from amrflow.operators import genes as G
from amrflow.operators import splits as S
from amrflow.sources.hits import hit_file_index, presence
from amrflow.sources.tables import read_table


def usable_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample ids of hit files whose header names the gene column."""
    return hit_file_index(read_table(spark, root, "hit_files")).filter("usable").select("sample_id")


def gene_inputs(spark: SparkSession, root: str):
    """``(presence, gene_sets, genes)`` of the usable hit files."""
    hits, listing = read_table(spark, root, "gene_hits"), read_table(spark, root, "hit_files")
    pres = presence(hits, hit_file_index(listing))
    sets = G.gene_sets(hits, listing)
    return pres, sets, pres.select("gene").distinct()


def labelled_samples(spark: SparkSession, root: str) -> DataFrame:
    """First-wins label per (sample_id, drug) of the curated modelling rows."""
    genomes, assays = read_table(spark, root, "genome_records"), read_table(spark, root, "assay_records")
    return C.first_wins_labels(C.labelled_rows(C.modelling_assays(genomes, assays))).select("sample_id", "drug", "label")


def labelled_strains(spark: SparkSession, root: str) -> DataFrame:
    """``drug, sample_id, label, stratum`` of labelled samples with a usable hit file; the stratum is the strain type."""
    strains = read_table(spark, root, "genome_records").groupBy("sample_id").agg(F.min("mlst").alias("stratum"))
    usable = usable_samples(spark, root).distinct()
    return labelled_samples(spark, root).join(usable, "sample_id", "left_semi").join(strains, "sample_id").select(
        "drug", "sample_id", "label", "stratum")


def drug_dataset(spark: SparkSession, root: str) -> DataFrame:
    """One labelled row per (drug, sample) with a usable hit file and its sorted gene set."""
    _, sets, _ = gene_inputs(spark, root)
    return S.dataset(labelled_samples(spark, root), usable_samples(spark, root), sets)


def _dataset_rows(spark, root) -> DataFrame:
    return drug_dataset(spark, root).select("drug", "sample_id", "label")


def stratified_holdout(spark: SparkSession, root: str) -> DataFrame:
    """20 % stratified test split per drug by largest-remainder class quotas."""
    return S.stratified_holdout(_dataset_rows(spark, root)).select("drug", "sample_id", "label", "split")


def class_counts_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Class counts per drug in the train and test parts of the hold-out split."""
    return S.class_counts_by_split(S.stratified_holdout(_dataset_rows(spark, root)))


def drug_min_samples(spark: SparkSession, root: str) -> DataFrame:
    """Drugs with at least 50 dataset rows."""
    return S.drugs_with_min_rows(_dataset_rows(spark, root), 50)


def cv_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows recorded in the prediction table (CV rows of the linear model)."""
    return FE.training_rows(read_table(spark, root, "predictions"), usable_samples(spark, root))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five stratified CV folds over each drug's training rows."""
    return S.stratified_folds(cv_training_rows(spark, root), 5).select("drug", "sample_id", "label", "fold")


def loo_folds(spark: SparkSession, root: str) -> DataFrame:
    """Leave-one-out folds over each drug's training rows."""
    return S.loo_folds(cv_training_rows(spark, root)).select("drug", "sample_id", "fold")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights per drug from the training rows."""
    return S.class_weights(cv_training_rows(spark, root))


def _counts(spark, root) -> DataFrame:
    pres, _, genes = gene_inputs(spark, root)
    return FE.gene_counts(cv_training_rows(spark, root), pres, genes)


def feature_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std of each 0/1 gene feature over training rows."""
    return FE.standardize_stats(_counts(spark, root))


def chi2_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square score (gene-present cells) of every gene per drug, ranked."""
    return FE.chi2_scores(_counts(spark, root))


def chi2_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 100 best genes per drug by chi-square score."""
    return FE.chi2_top_k(FE.chi2_scores(_counts(spark, root)), 100)


# SQL: curated labels joined with usable hit files, and CV training rows with gene counts.
DATASET_SQL_PREFIX = r"""
WITH flags AS (
  SELECT sample_id,
         bool_or(coalesce(contains(mlst, 'SchemeP') AND genome_quality = 'Good'
                          AND checkm_completeness >= 95, false)) AS kept,
         bool_or(coalesce(starts_with(geographic_location, 'India'), false)) AS holdout
  FROM genome_records GROUP BY sample_id
),
labelled AS (
  SELECT sample_id, lower(trim(antibiotic)) AS drug, assay_id,
         CASE WHEN resistant_phenotype IN ('Resistant', 'Intermediate') THEN 1 ELSE 0 END AS label
  FROM assay_records
  WHERE sample_id IN (SELECT sample_id FROM flags WHERE kept AND NOT holdout)
    AND measurement_unit = 'mg/L' AND evidence = 'Laboratory Method'
    AND testing_standard IN ('CLSI', 'clsi') AND ends_with(antibiotic, 'enem')
    AND resistant_phenotype IN ('Resistant', 'Intermediate', 'Susceptible')
),
first_label AS (
  SELECT sample_id, drug, arg_min(label, assay_id) AS label FROM labelled GROUP BY sample_id, drug
),
files AS (
  SELECT regexp_replace(file_name, '\.tsv$', '') AS sample_id, file_name
  FROM hit_files
  WHERE ends_with(file_name, '.tsv')
    AND list_contains(list_transform(string_split(header_line, chr(9)), lambda x: trim(x)), 'Element symbol')
),
pres AS (
  SELECT DISTINCT f.sample_id, trim(h.element_symbol) AS gene
  FROM gene_hits h JOIN files f USING (file_name)
  WHERE h.element_symbol IS NOT NULL
    AND trim(h.element_symbol) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '<NA>', '#N/A')
),
ds AS (
  SELECT l.drug, l.sample_id, l.label::INTEGER AS label FROM first_label l
  WHERE l.sample_id IN (SELECT sample_id FROM files)
),
train AS (
  SELECT DISTINCT drug, sample_id, y AS label FROM predictions
  WHERE split = 'cv' AND model = 'lr' AND sample_id IN (SELECT sample_id FROM files)
),
counts AS (
  SELECT d.drug, g.gene, d.n, d.n1,
         count(t.sample_id) AS k, count(t.sample_id) FILTER (WHERE t.label = 1) AS k1
  FROM (SELECT drug, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n1 FROM train GROUP BY drug) d
  CROSS JOIN (SELECT DISTINCT gene FROM pres) g
  LEFT JOIN (train t JOIN pres p USING (sample_id)) ON t.drug = d.drug AND p.gene = g.gene
  GROUP BY d.drug, g.gene, d.n, d.n1
)
"""

DRUG_DATASET_SQL = DATASET_SQL_PREFIX + r"""
SELECT ds.drug, ds.sample_id, ds.label,
       coalesce((SELECT list(gene ORDER BY gene) FROM pres p WHERE p.sample_id = ds.sample_id), []::VARCHAR[]) AS genes
FROM ds
"""

CLASS_COUNTS_BY_SPLIT_SQL = DATASET_SQL_PREFIX + r"""
, cc AS (SELECT drug, label, count(*) AS n_c, sum(count(*)) OVER (PARTITION BY drug) AS n FROM ds GROUP BY drug, label),
q AS (SELECT *, (n + 4) // 5 AS n_test, ((n + 4) // 5) * n_c // n AS base, (((n + 4) // 5) * n_c) % n AS rem FROM cc),
r AS (SELECT *, row_number() OVER (PARTITION BY drug ORDER BY rem DESC, n_c DESC, label) AS rk,
             n_test - sum(base) OVER (PARTITION BY drug) AS leftover FROM q),
quota AS (SELECT drug, label, n_c, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS test_n FROM r)
SELECT drug, s.split, label, (CASE WHEN s.split = 'test' THEN test_n ELSE n_c - test_n END)::BIGINT AS n_rows
FROM quota CROSS JOIN (VALUES ('train'), ('test')) s(split)
"""

MIN_SAMPLE_DRUGS_SQL = DATASET_SQL_PREFIX + r"""
SELECT drug, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE label = 1)::BIGINT AS n_ns
FROM ds GROUP BY drug HAVING count(*) >= 50
"""

CLASS_WEIGHTS_SQL = DATASET_SQL_PREFIX + r"""
SELECT drug, label, count(*)::BIGINT AS n_rows,
       sum(count(*)) OVER (PARTITION BY drug) / (2.0 * count(*)) AS weight
FROM train GROUP BY drug, label
"""

FEATURE_MEAN_SCALE_SQL = DATASET_SQL_PREFIX + r"""
SELECT drug, gene, k / n AS mean,
       CASE WHEN sqrt(k / n * (1 - k / n)) = 0 THEN 1.0 ELSE sqrt(k / n * (1 - k / n)) END AS scale
FROM counts
"""

CHI2_SCORES_SQL = DATASET_SQL_PREFIX + r"""
, s AS (
  SELECT drug, gene,
         CASE WHEN k > 0 THEN
           power(k1 - k * n1 / n, 2) / (k * n1 / n) + power((k - k1) - k * (n - n1) / n, 2) / (k * (n - n1) / n)
         END AS chi2
  FROM counts
)
SELECT drug, gene, chi2, row_number() OVER (PARTITION BY drug ORDER BY chi2 DESC NULLS LAST, gene)::BIGINT AS rank FROM s
"""

CHI2_TOP_K_SQL = CHI2_SCORES_SQL.replace(
    "SELECT drug, gene, chi2, row_number() OVER (PARTITION BY drug ORDER BY chi2 DESC NULLS LAST, gene)::BIGINT AS rank FROM s",
    "SELECT drug, gene, rank FROM (SELECT drug, gene, row_number() OVER (PARTITION BY drug ORDER BY chi2 DESC NULLS LAST, gene)::BIGINT AS rank FROM s) WHERE rank <= 100",
)
