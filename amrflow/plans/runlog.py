"""Run-log and id-list queries, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amrflow.operators import runlog as R
from amrflow.session import fresh_dir
from amrflow.sources.tables import read_table, table_files
from amrflow.streaming.hits import ingest_hits
from amrflow.streaming.runlog import track_status


def genome_id_list(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, distinct, sorted requested-genome ids (error when empty)."""
    return R.genome_id_list(read_table(spark, root, "id_lines"))


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Events and items per stage and status, with per-stage totals."""
    return R.run_manifest(read_table(spark, root, "run_log"))


def resume_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Requested genomes still to process per stage (no non-empty output recorded)."""
    return R.resume_worklist(read_table(spark, root, "id_lines"), read_table(spark, root, "run_log"))


def hit_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream all gene-hit rows into a fresh presence table; return that table."""
    work = fresh_dir(spark, "hit_stream")
    return ingest_hits(
        spark, table_files(root, "gene_hits"), read_table(spark, root, "hit_files"),
        f"{work}/presence", f"{work}/checkpoint",
    )


def run_log_stream_status(spark: SparkSession, root: str) -> DataFrame:
    """Stream the job log into a fresh status table by upsert; return the current status."""
    work = fresh_dir(spark, "run_status")
    return track_status(spark, table_files(root, "run_log"), f"{work}/status", f"{work}/checkpoint")


GENOME_ID_LIST_SQL = r"""
SELECT DISTINCT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS sample_id FROM id_lines
WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
"""

RUN_MANIFEST_SQL = r"""
SELECT stage, status, count(DISTINCT event_id)::BIGINT AS n_events, count(DISTINCT item)::BIGINT AS n_items
FROM run_log GROUP BY stage, status
UNION ALL
SELECT stage, 'all', count(DISTINCT event_id)::BIGINT, count(DISTINCT item)::BIGINT FROM run_log GROUP BY stage
"""

RESUME_WORKLIST_SQL = r"""
WITH ids AS (
  SELECT DISTINCT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS sample_id FROM id_lines
  WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
),
stages AS (SELECT unnest(['fetch', 'annotate', 'kmer_count']) AS stage)
SELECT s.stage, i.sample_id FROM stages s CROSS JOIN ids i
WHERE NOT EXISTS (
  SELECT 1 FROM run_log r WHERE r.stage = s.stage AND r.item = i.sample_id
    AND r.status IN ('downloaded', 'skipped', 'done', 'cached') AND r.output_bytes > 0)
"""

RUN_STATUS_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM run_log)
SELECT stage, item, arg_max(status, (finished_at, event_id)) AS status,
       arg_max(attempt, (finished_at, event_id)) AS attempt,
       max(finished_at) AS finished_at,
       arg_max(output_bytes, (finished_at, event_id)) AS output_bytes,
       arg_max(event_id, (finished_at, event_id)) AS event_id,
       count(DISTINCT event_id)::BIGINT AS n_attempts
FROM e GROUP BY stage, item
"""

HIT_STREAM_PRESENCE_SQL = r"""
WITH files AS (
  SELECT regexp_replace(file_name, '\.tsv$', '') AS sample_id, file_name FROM hit_files
  WHERE ends_with(file_name, '.tsv')
    AND list_contains(list_transform(string_split(header_line, chr(9)), lambda x: trim(x)), 'Element symbol')
)
SELECT DISTINCT f.sample_id, trim(h.element_symbol) AS gene
FROM gene_hits h JOIN files f USING (file_name)
WHERE h.element_symbol IS NOT NULL
  AND trim(h.element_symbol) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '<NA>', '#N/A')
"""
