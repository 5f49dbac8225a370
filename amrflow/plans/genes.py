"""Gene-hit queries: file validation, presence matrix, metadata, prevalence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amrflow.operators import genes as G
from amrflow.session import fresh_dir
from amrflow.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "gene_hits"), read_table(spark, root, "hit_files")


def hit_file_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Status and row counts of every hit file (failed = header without gene column).

    Failed files go to ``quarantine`` under ``out_dir``, with the header found
    in them; all others go to ``files``.
    """
    out = out_dir or fresh_dir(spark, "hit_file_ingest")
    hits, listing = _inputs(spark, root)
    columns = ["file_name", "sample_id", "status", "n_rows", "n_genes"]
    status = G.file_status(hits, listing).select(columns)
    status.filter("status != 'failed'").write.mode("errorifexists").parquet(f"{out}/files")
    status.filter("status = 'failed'").join(listing.select("file_name", "header_line"), "file_name").write.mode(
        "errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/files").union(spark.read.parquet(f"{out}/quarantine").select(columns))


def gene_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned genes with row counts and number of raw spellings."""
    return G.gene_tokens(*_inputs(spark, root))


def hits_scope_type_filter(spark: SparkSession, root: str) -> DataFrame:
    """Hit rows of scope ``core`` and types AMR or STRESS, case-insensitive."""
    return G.scope_type_filter(*_inputs(spark, root), scope="core", types="AMR,STRESS")


def gene_first_seen_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata of each gene from its first row in file and line order."""
    return G.first_seen_metadata(*_inputs(spark, root))


def genes_per_sample(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genes and hit lines per sample, zero for failed and empty files."""
    return G.genes_per_sample(*_inputs(spark, root))


def gene_presence_dense(spark: SparkSession, root: str) -> DataFrame:
    """Every sample by every gene with 0/1 presence and the sample status."""
    return G.dense_presence(*_inputs(spark, root))


def gene_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide 0/1 export: one row per sample, one column per gene in sorted order."""
    return G.wide_matrix(*_inputs(spark, root))


def gene_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Per gene: metadata, prevalence and percentage of all hit files."""
    return G.prevalence(*_inputs(spark, root))


def gene_matrix_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row matrix summary: samples, genes, core, rare, mean genes per sample."""
    return G.matrix_summary(*_inputs(spark, root))


# Shared SQL: hit files with sample id and usability, and rows with the cleaned gene.
HIT_ROWS_SQL_PREFIX = r"""
WITH files AS (
  SELECT file_name,
         regexp_replace(file_name, '\.tsv$', '') AS sample_id,
         list_contains(list_transform(string_split(header_line, chr(9)), lambda x: trim(x)), 'Element symbol') AS usable
  FROM hit_files
  WHERE ends_with(file_name, '.tsv')
),
all_rows AS (
  SELECT h.*, f.sample_id, f.usable,
         CASE WHEN h.element_symbol IS NULL
                OR trim(h.element_symbol) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '<NA>', '#N/A')
              THEN NULL ELSE trim(h.element_symbol) END AS gene
  FROM gene_hits h JOIN files f USING (file_name)
),
gene_rows AS (
  SELECT * FROM all_rows WHERE usable AND gene IS NOT NULL
),
pres AS (
  SELECT DISTINCT sample_id, gene FROM gene_rows
)
"""

HIT_FILE_STATUS_SQL = HIT_ROWS_SQL_PREFIX + r"""
, per_file AS (
  SELECT file_name, count(DISTINCT line_no) AS n_rows, count(DISTINCT gene) AS n_genes
  FROM all_rows GROUP BY file_name
)
SELECT f.file_name, f.sample_id,
       CASE WHEN NOT f.usable THEN 'failed' WHEN coalesce(p.n_genes, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(p.n_rows, 0)::BIGINT AS n_rows,
       (CASE WHEN f.usable THEN coalesce(p.n_genes, 0) ELSE 0 END)::BIGINT AS n_genes
FROM files f LEFT JOIN per_file p USING (file_name)
"""

GENE_TOKEN_COUNTS_SQL = HIT_ROWS_SQL_PREFIX + r"""
SELECT gene, count(DISTINCT (file_name, line_no))::BIGINT AS n_rows,
       count(DISTINCT element_symbol)::BIGINT AS n_spellings
FROM gene_rows GROUP BY gene
"""

SCOPE_TYPE_ROWS_SQL = HIT_ROWS_SQL_PREFIX + r"""
SELECT DISTINCT file_name, line_no FROM all_rows
WHERE lower(scope) = 'core' AND lower(type) IN ('amr', 'stress')
"""

GENE_FIRST_SEEN_SQL = HIT_ROWS_SQL_PREFIX + r"""
SELECT gene, type, subtype, class, subclass FROM (
  SELECT gene, type, subtype, class, subclass,
         row_number() OVER (PARTITION BY gene ORDER BY file_name, line_no) AS rn
  FROM gene_rows)
WHERE rn = 1
"""

GENES_PER_SAMPLE_SQL = HIT_ROWS_SQL_PREFIX + r"""
, per_file AS (
  SELECT file_name, count(DISTINCT gene) AS n_genes, count(DISTINCT line_no) AS n_hits
  FROM gene_rows GROUP BY file_name
)
SELECT f.sample_id, coalesce(p.n_genes, 0)::BIGINT AS n_genes, coalesce(p.n_hits, 0)::BIGINT AS n_hits
FROM files f LEFT JOIN per_file p USING (file_name)
"""

DENSE_PRESENCE_SQL = HIT_ROWS_SQL_PREFIX + r"""
, per_file AS (SELECT file_name, count(DISTINCT gene) AS n_genes FROM gene_rows GROUP BY file_name),
samples AS (
  SELECT f.sample_id,
         CASE WHEN NOT f.usable THEN 'failed' WHEN coalesce(p.n_genes, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
  FROM files f LEFT JOIN per_file p USING (file_name)
),
genes AS (SELECT DISTINCT gene FROM pres)
SELECT s.sample_id, g.gene, s.status,
       (CASE WHEN p.gene IS NULL THEN 0 ELSE 1 END)::INTEGER AS present
FROM samples s CROSS JOIN genes g
LEFT JOIN pres p ON p.sample_id = s.sample_id AND p.gene = g.gene
"""

GENE_PREVALENCE_SQL = HIT_ROWS_SQL_PREFIX + r"""
, meta AS (
  SELECT gene, type, subtype, class, subclass FROM (
    SELECT gene, type, subtype, class, subclass,
           row_number() OVER (PARTITION BY gene ORDER BY file_name, line_no) AS rn
    FROM gene_rows) WHERE rn = 1
),
n AS (SELECT count(*) AS n FROM files)
SELECT m.gene, m.type, m.subtype, m.class, m.subclass,
       count(*)::BIGINT AS prevalence,
       round_even(100.0 * count(*) / any_value(n.n), 2) AS prevalence_pct
FROM pres p JOIN meta m USING (gene) CROSS JOIN n
GROUP BY m.gene, m.type, m.subtype, m.class, m.subclass
"""

GENE_MATRIX_SUMMARY_SQL = HIT_ROWS_SQL_PREFIX + r"""
, prev AS (SELECT gene, count(*) AS p FROM pres GROUP BY gene),
n AS (SELECT count(*) AS n FROM files)
SELECT any_value(n.n)::BIGINT AS n_samples,
       count(prev.gene)::BIGINT AS n_genes,
       count(*) FILTER (WHERE p >= 0.9 * n.n)::BIGINT AS n_core,
       count(*) FILTER (WHERE p <= 0.05 * n.n)::BIGINT AS n_rare,
       coalesce(sum(p), 0) / any_value(n.n) AS mean_genes
FROM prev CROSS JOIN n
"""
