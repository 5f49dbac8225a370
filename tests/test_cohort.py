"""Cohort curation queries against their SQL statements, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from amrflow.operators import cohort as C
from amrflow.operators import profile as PR
from amrflow.plans import cohort as P
from tests.conftest import assert_same_rows, duckdb_result, sf_dir

CASES = [
    (P.genome_profile, P.GENOME_COLUMN_PROFILE_SQL),
    (P.cohort_genomes, P.COHORT_GENOMES_SQL),
    (P.cohort_assays, P.COHORT_ASSAY_IDS_SQL),
    (P.carbapenem_assays, P.CARBAPENEM_ASSAYS_SQL),
    (P.geographic_holdout, P.HOLDOUT_FLAGS_SQL),
    (P.censoring_summary, P.CENSORING_COUNTS_SQL),
    (P.phenotype_coverage, P.PHENOTYPE_COVERAGE_SQL),
    (P.label_collapse, P.LABEL_CODES_SQL),
    (P.label_guard_violations, P.LABEL_GUARD_SQL),
    (P.collapse_summary, P.COLLAPSE_COUNTS_SQL),
    (P.first_wins_labels, P.FIRST_WINS_LABELS_SQL),
    (P.label_conflicts, P.LABEL_CONFLICTS_SQL),
    (P.cohort_attrition, P.ATTRITION_COUNTS_SQL),
    (P.failed_id_list, P.FAILED_IDS_SQL),
    (P.mlst_frequency, P.MLST_FREQUENCY_SQL),
    (P.cohort_distinct_counts, P.DISTINCT_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, sf):
    folder = sf_dir(sf)
    assert_same_rows(query(spark, folder), sql, folder)


def test_approx_samples_within_tolerance(spark):
    folder = sf_dir("sf0.01")
    got = {r.drug: (r.approx_samples, r.n_rows) for r in P.approx_samples_per_drug(spark, folder).collect()}
    exact = duckdb_result(
        "SELECT lower(trim(antibiotic)) AS drug, count(DISTINCT sample_id) AS n, count(*) AS r "
        "FROM assay_records WHERE antibiotic IS NOT NULL GROUP BY 1", folder)
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        approx, rows = got[rec.drug]
        assert rows == rec.r
        assert abs(approx - rec.n) <= 0.05 * rec.n


def test_membership_does_not_multiply_and_nulls_stay(spark):
    genomes = spark.createDataFrame([
        Row(sample_id="1.10", mlst="SchemeP.ST2", genome_quality="Good", checkm_completeness=99.0, geographic_location=None),
        Row(sample_id="1.10", mlst="SchemeP.ST2", genome_quality="Good", checkm_completeness=99.0, geographic_location=None),
        Row(sample_id="1.2", mlst="SchemeP.ST3", genome_quality="Good ", checkm_completeness=99.0, geographic_location="Peru"),
        Row(sample_id="1.3", mlst="SchemeP.ST3", genome_quality="Good", checkm_completeness=None, geographic_location="Peru"),
        Row(sample_id="1.4", mlst="SchemeP.ST3", genome_quality="Good", checkm_completeness=95.0, geographic_location="India: Goa"),
    ], "sample_id string, mlst string, genome_quality string, checkm_completeness double, geographic_location string")
    base = dict(measurement="1", measurement_sign="=", measurement_value=1.0, measurement_unit="mg/L",
                evidence="Laboratory Method", testing_standard="CLSI", genome_name="g")
    assays = spark.createDataFrame([
        Row(assay_id=1, sample_id="1.10", antibiotic="meropenem", resistant_phenotype="Resistant", **base),
        Row(assay_id=2, sample_id="1.10", antibiotic="meropenem", resistant_phenotype="Susceptible", **base),
        Row(assay_id=3, sample_id="1.10", antibiotic=" meropenem ", resistant_phenotype="Susceptible", **base),
        Row(assay_id=4, sample_id="1.4", antibiotic="imipenem", resistant_phenotype="Susceptible", **base),
        Row(assay_id=5, sample_id="1.10", antibiotic="imipenem", resistant_phenotype="susceptible", **base),
    ])
    assert sorted(r.sample_id for r in C.cohort_genomes(genomes).collect()) == ["1.10", "1.4"]
    carb = C.carbapenem_assays(genomes, assays)
    assert sorted(r.assay_id for r in carb.collect()) == [1, 2, 4, 5]
    modelling = C.modelling_assays(genomes, assays)
    assert sorted(r.assay_id for r in modelling.collect()) == [1, 2, 5]
    labelled = C.labelled_rows(modelling)
    wins = {(r.sample_id, r.drug): (r.assay_id, r.label) for r in C.first_wins_labels(labelled).collect()}
    assert wins == {("1.10", "meropenem"): (1, 1)}
    conflicts = C.label_conflicts(labelled).collect()
    assert [(r.n_rows, r.n_ns, r.kept_label) for r in conflicts] == [(2, 1, 1)]
    guard = {r.resistant_phenotype: r.n_rows for r in C.label_guard_violations(modelling).collect()}
    assert guard == {"susceptible": 1}


def test_profile_counts_every_column(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "a int, b string")
    rows = {r.column_name: (r.data_type, r.non_null, r.n_rows) for r in PR.table_profile(df).collect()}
    assert rows == {"a": ("int", 3, 3), "b": ("string", 2, 3)}
