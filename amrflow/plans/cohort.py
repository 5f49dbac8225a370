"""Cohort curation queries over genome records, assays and the failure log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amrflow.operators import cohort as C
from amrflow.operators import profile as PR
from amrflow.sources.tables import read_table


def _genomes(spark, root):
    return read_table(spark, root, "genome_records")


def _assays(spark, root):
    return read_table(spark, root, "assay_records")


def _modelling(spark, root) -> DataFrame:
    return C.modelling_assays(_genomes(spark, root), _assays(spark, root))


def genome_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the genome records: type, non-null count and total rows."""
    return PR.table_profile(_genomes(spark, root))


def cohort_genomes(spark: SparkSession, root: str) -> DataFrame:
    """Genomes of the study cohort (strain scheme, quality, completeness)."""
    return C.cohort_genomes(_genomes(spark, root))


def cohort_assays(spark: SparkSession, root: str) -> DataFrame:
    """Assay ids of cohort genomes with MIC unit, lab evidence and CLSI standard."""
    return C.cohort_assays(_genomes(spark, root), _assays(spark, root)).select("assay_id")


def carbapenem_assays(spark: SparkSession, root: str) -> DataFrame:
    """Cohort assays of carbapenems (antibiotic name ending in ``enem``)."""
    return C.carbapenem_assays(_genomes(spark, root), _assays(spark, root)).select(
        "assay_id", "sample_id", "antibiotic"
    )


def geographic_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Carbapenem cohort assays flagged as production hold-out or modelling."""
    return C.holdout_split(_genomes(spark, root), _assays(spark, root)).select(
        "assay_id", "sample_id", "holdout"
    )


def censoring_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per carbapenem: measurement-sign counts, rows and samples of modelling assays."""
    return C.censoring_summary(_modelling(spark, root))


def phenotype_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per antibiotic: phenotype and MIC coverage and the phenotype distribution."""
    return C.phenotype_coverage(_modelling(spark, root))


def label_collapse(spark: SparkSession, root: str) -> DataFrame:
    """Binary label and code of every assay record."""
    return C.label_collapse(_assays(spark, root))


def label_guard_violations(spark: SparkSession, root: str) -> DataFrame:
    """Phenotype texts of modelling assays that map to no label (empty = guard passes)."""
    return C.label_guard_violations(_modelling(spark, root))


def collapse_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per antibiotic: S/NS counts, R and I parts, total, percentages and samples."""
    return C.collapse_summary(_modelling(spark, root))


def first_wins_labels(spark: SparkSession, root: str) -> DataFrame:
    """One label per sample and drug, from the smallest assay id."""
    return C.first_wins_labels(C.labelled_rows(_modelling(spark, root)))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sample and drug pairs whose modelling rows carry both labels."""
    return C.label_conflicts(C.labelled_rows(_modelling(spark, root)))


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Modelling rows per drug and label, split by download failure."""
    return C.cohort_attrition(C.labelled_rows(_modelling(spark, root)), read_table(spark, root, "fetch_failures"))


def failed_id_list(spark: SparkSession, root: str) -> DataFrame:
    """Failed downloads once each, with the first error line."""
    return C.failed_id_list(read_table(spark, root, "fetch_failures"))


def mlst_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Strain types by number of distinct genomes, ranked."""
    return PR.mlst_frequency(_genomes(spark, root))


def cohort_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genomes, strain types, assayed samples, antibiotic spellings, drugs."""
    return PR.cohort_distinct_counts(_genomes(spark, root), _assays(spark, root))


def approx_samples_per_drug(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct samples per drug (HyperLogLog++), exact row counts."""
    return PR.approx_samples_per_drug(_assays(spark, root))


# Shared SQL: per-genome flags and the assay stages of the cohort.
COHORT_SQL_PREFIX = r"""
WITH flags AS (
  SELECT sample_id,
         bool_or(coalesce(contains(mlst, 'SchemeP') AND genome_quality = 'Good'
                          AND checkm_completeness >= 95, false)) AS kept,
         bool_or(coalesce(starts_with(geographic_location, 'India'), false)) AS holdout
  FROM genome_records GROUP BY sample_id
),
cohort AS (
  SELECT a.* FROM assay_records a
  WHERE a.sample_id IN (SELECT sample_id FROM flags WHERE kept)
    AND a.measurement_unit = 'mg/L' AND a.evidence = 'Laboratory Method'
    AND a.testing_standard IN ('CLSI', 'clsi')
),
carb AS (SELECT * FROM cohort WHERE ends_with(antibiotic, 'enem')),
modelling AS (
  SELECT * FROM carb WHERE sample_id IN (SELECT sample_id FROM flags WHERE kept AND NOT holdout)
),
labelled AS (
  SELECT *, lower(trim(antibiotic)) AS drug,
         CASE WHEN resistant_phenotype IN ('Resistant', 'Intermediate') THEN 1 ELSE 0 END AS label,
         CASE WHEN resistant_phenotype IN ('Resistant', 'Intermediate') THEN 'Non-Susceptible'
              ELSE 'Susceptible' END AS binary_label
  FROM modelling WHERE resistant_phenotype IN ('Resistant', 'Intermediate', 'Susceptible')
)
"""

COHORT_GENOMES_SQL = COHORT_SQL_PREFIX + "SELECT sample_id FROM flags WHERE kept"

COHORT_ASSAY_IDS_SQL = COHORT_SQL_PREFIX + "SELECT assay_id FROM cohort"

CARBAPENEM_ASSAYS_SQL = COHORT_SQL_PREFIX + "SELECT assay_id, sample_id, antibiotic FROM carb"

HOLDOUT_FLAGS_SQL = COHORT_SQL_PREFIX + r"""
SELECT c.assay_id, c.sample_id, coalesce(f.holdout, false) AS holdout
FROM carb c LEFT JOIN flags f USING (sample_id)
"""

CENSORING_COUNTS_SQL = COHORT_SQL_PREFIX + r"""
, drugs AS (SELECT unnest(['imipenem', 'meropenem', 'ertapenem', 'doripenem']) AS antibiotic)
SELECT d.antibiotic,
       count(*) FILTER (WHERE m.measurement_sign = '=')::BIGINT AS n_eq,
       count(*) FILTER (WHERE m.measurement_sign = '<=')::BIGINT AS n_le,
       count(*) FILTER (WHERE m.measurement_sign = '>')::BIGINT AS n_gt,
       count(*) FILTER (WHERE m.measurement_sign = '>=')::BIGINT AS n_ge,
       count(m.assay_id)::BIGINT AS n_rows,
       count(DISTINCT m.sample_id)::BIGINT AS n_samples
FROM drugs d LEFT JOIN modelling m USING (antibiotic)
GROUP BY d.antibiotic
"""

PHENOTYPE_COVERAGE_SQL = COHORT_SQL_PREFIX + r"""
, dist AS (
  SELECT antibiotic, map_from_entries(list((resistant_phenotype, n))) AS distribution
  FROM (SELECT antibiotic, resistant_phenotype, count(*)::BIGINT AS n FROM modelling
        WHERE resistant_phenotype IS NOT NULL GROUP BY ALL)
  GROUP BY antibiotic
)
SELECT t.antibiotic, t.n_rows, t.n_phenotype, t.n_mic, t.n_samples,
       coalesce(d.distribution, MAP {}) AS distribution
FROM (SELECT antibiotic, count(*)::BIGINT AS n_rows, count(resistant_phenotype)::BIGINT AS n_phenotype,
             count(measurement_value)::BIGINT AS n_mic, count(DISTINCT sample_id)::BIGINT AS n_samples
      FROM modelling GROUP BY antibiotic) t
LEFT JOIN dist d USING (antibiotic)
"""

LABEL_CODES_SQL = r"""
SELECT assay_id,
       CASE WHEN resistant_phenotype IN ('Resistant', 'Intermediate') THEN 'Non-Susceptible'
            WHEN resistant_phenotype = 'Susceptible' THEN 'Susceptible' END AS binary_label,
       CASE WHEN resistant_phenotype IN ('Resistant', 'Intermediate') THEN 1
            WHEN resistant_phenotype = 'Susceptible' THEN 0 END::INTEGER AS label_code
FROM assay_records
"""

LABEL_GUARD_SQL = COHORT_SQL_PREFIX + r"""
SELECT resistant_phenotype, count(*)::BIGINT AS n_rows FROM modelling
WHERE resistant_phenotype IS NOT NULL
  AND resistant_phenotype NOT IN ('Resistant', 'Intermediate', 'Susceptible')
GROUP BY resistant_phenotype
"""

COLLAPSE_COUNTS_SQL = COHORT_SQL_PREFIX + r"""
SELECT antibiotic,
       count(*) FILTER (WHERE label = 0)::BIGINT AS n_s,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_ns,
       count(*) FILTER (WHERE resistant_phenotype = 'Resistant')::BIGINT AS n_r,
       count(*) FILTER (WHERE resistant_phenotype = 'Intermediate')::BIGINT AS n_i,
       count(*)::BIGINT AS n_total,
       round_even(100.0 * count(*) FILTER (WHERE label = 0) / count(*), 1) AS pct_s,
       round_even(100.0 * count(*) FILTER (WHERE label = 1) / count(*), 1) AS pct_ns,
       count(DISTINCT sample_id)::BIGINT AS n_samples
FROM labelled GROUP BY antibiotic
"""

FIRST_WINS_LABELS_SQL = COHORT_SQL_PREFIX + r"""
SELECT sample_id, drug, assay_id, label::INTEGER AS label FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id, drug ORDER BY assay_id) AS rn FROM labelled)
WHERE rn = 1
"""

LABEL_CONFLICTS_SQL = COHORT_SQL_PREFIX + r"""
SELECT sample_id, drug, count(*)::BIGINT AS n_rows, sum(label)::BIGINT AS n_ns,
       arg_min(label, assay_id)::INTEGER AS kept_label
FROM labelled GROUP BY sample_id, drug
HAVING min(label) <> max(label)
"""

ATTRITION_COUNTS_SQL = COHORT_SQL_PREFIX + r"""
SELECT antibiotic AS drug,
       sample_id IN (SELECT sample_id FROM fetch_failures) AS failed,
       binary_label, count(*)::BIGINT AS n_rows, count(DISTINCT sample_id)::BIGINT AS n_samples
FROM labelled GROUP BY ALL
"""

FAILED_IDS_SQL = r"""
SELECT sample_id, min(rtrim(split_part(log, chr(10), 1))) AS error, count(*)::BIGINT AS n_reports
FROM fetch_failures GROUP BY sample_id
"""

MLST_FREQUENCY_SQL = r"""
SELECT mlst, n_genomes, row_number() OVER (ORDER BY n_genomes DESC, mlst)::BIGINT AS rank FROM (
  SELECT mlst, count(DISTINCT sample_id)::BIGINT AS n_genomes FROM genome_records
  WHERE mlst IS NOT NULL GROUP BY mlst)
"""

DISTINCT_COUNTS_SQL = r"""
SELECT (SELECT count(DISTINCT sample_id) FROM genome_records)::BIGINT AS n_genomes,
       (SELECT count(DISTINCT mlst) FROM genome_records)::BIGINT AS n_mlst,
       (SELECT count(DISTINCT sample_id) FROM assay_records)::BIGINT AS n_assay_samples,
       (SELECT count(DISTINCT antibiotic) FROM assay_records)::BIGINT AS n_antibiotics,
       (SELECT count(DISTINCT lower(trim(antibiotic))) FROM assay_records)::BIGINT AS n_drugs
"""

GENOME_COLUMN_PROFILE_SQL = r"""
SELECT column_name, data_type, non_null, n_rows FROM (
  UNPIVOT (SELECT count(*)::BIGINT AS n_rows,
                  count(sample_id)::BIGINT AS sample_id, count(genome_name)::BIGINT AS genome_name,
                  count(mlst)::BIGINT AS mlst, count(genome_quality)::BIGINT AS genome_quality,
                  count(checkm_completeness)::BIGINT AS checkm_completeness,
                  count(checkm_contamination)::BIGINT AS checkm_contamination,
                  count(geographic_location)::BIGINT AS geographic_location,
                  count(isolation_source)::BIGINT AS isolation_source,
                  count(host_name)::BIGINT AS host_name, count(collection_date)::BIGINT AS collection_date,
                  count(sequencing_status)::BIGINT AS sequencing_status, count(contigs)::BIGINT AS contigs,
                  count(genome_length)::BIGINT AS genome_length, count(gc_content)::BIGINT AS gc_content,
                  count(date_inserted)::BIGINT AS date_inserted
           FROM genome_records)
  ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE non_null)
JOIN (VALUES ('sample_id', 'string'), ('genome_name', 'string'), ('mlst', 'string'),
             ('genome_quality', 'string'), ('checkm_completeness', 'double'),
             ('checkm_contamination', 'double'), ('geographic_location', 'string'),
             ('isolation_source', 'string'), ('host_name', 'string'), ('collection_date', 'string'),
             ('sequencing_status', 'string'), ('contigs', 'int'), ('genome_length', 'bigint'),
             ('gc_content', 'double'), ('date_inserted', 'timestamp')) t(column_name, data_type)
USING (column_name)
"""
