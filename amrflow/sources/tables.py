"""Parquet tables of a study folder, read with their declared schemas.

Each raw input is a parquet table ``<root>/<name>.parquet``.  Reading with an
explicit schema keeps sample ids as text (they look like numbers, and a
numeric reading loses trailing zeros) and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "genome_records": (
        "sample_id string, genome_name string, mlst string, genome_quality string, "
        "checkm_completeness double, checkm_contamination double, geographic_location string, "
        "isolation_source string, host_name string, collection_date string, "
        "sequencing_status string, contigs int, genome_length bigint, gc_content double, "
        "date_inserted timestamp"
    ),
    "assay_records": (
        "assay_id bigint, sample_id string, genome_name string, antibiotic string, "
        "measurement string, measurement_sign string, measurement_value double, "
        "measurement_unit string, laboratory_typing_method string, "
        "laboratory_typing_platform string, testing_standard string, evidence string, "
        "resistant_phenotype string"
    ),
    "id_lines": "line string",
    "fetch_failures": "sample_id string, log string",
    "hit_files": "file_name string, byte_size bigint, modified_at timestamp, header_line string",
    "gene_hits": (
        "file_name string, line_no int, protein_id string, contig_id string, start string, "
        "stop string, strand string, element_symbol string, element_name string, scope string, "
        "type string, subtype string, class string, subclass string, method string, "
        "target_length string, reference_sequence_length string, "
        "pct_coverage_of_reference string, pct_identity_to_reference string, "
        "alignment_length string, closest_reference_accession string, "
        "closest_reference_name string, hmm_accession string, hmm_description string"
    ),
    "assembly_records": "file_name string, record_no int, header string, sequence string",
    "region_assemblies": "file_name string, record_no int, header string, sequence string",
    "run_log": (
        "event_id bigint, stage string, item string, status string, output_bytes bigint, "
        "attempt int, started_at timestamp, finished_at timestamp, logged_at timestamp, "
        "message string"
    ),
    "predictions": (
        "drug string, model string, split string, fold int, sample_id string, y int, "
        "score double, pred int"
    ),
    "model_terms": "drug string, model string, term string, coef double",
    "param_space": (
        "model string, param string, kind string, low double, high double, "
        "choices array<string>"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_files(root: str, name: str) -> str:
    """Path for a stream over a table that is one file or a folder of files.

    A stream takes a single file only as a pattern, so the name is written as one.
    """
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the study folder ``root`` with its schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))
