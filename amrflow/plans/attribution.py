"""Attribution queries of the fitted linear model: values, importance and plot data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrflow.operators import attribution as A
from amrflow.operators.features import training_rows
from amrflow.plans.modeling import gene_inputs, usable_samples
from amrflow.sources.tables import read_table


def _setup(spark: SparkSession, root: str):
    preds = read_table(spark, root, "predictions")
    usable = usable_samples(spark, root)
    pres, sets, _ = gene_inputs(spark, root)
    weights, intercepts = A.linear_terms(read_table(spark, root, "model_terms"), "lr")
    background = training_rows(preds, usable, "cv", "lr")
    explained = training_rows(preds, usable, "test", "lr")
    means = A.background_means(weights, background, pres)
    return explained, sets, means, intercepts, background


def _attr(spark, root) -> DataFrame:
    explained, sets, means, _, _ = _setup(spark, root)
    return A.linear_attributions(explained, sets, means)


def linear_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Attribution of each gene for each explained test sample, per drug."""
    return _attr(spark, root)


def attribution_importance(spark: SparkSession, root: str) -> DataFrame:
    """Genes ranked per drug by mean absolute attribution."""
    return A.importance(_attr(spark, root))


def top_features_bar(spark: SparkSession, root: str) -> DataFrame:
    """Bar-chart data: the 20 genes per drug with the largest mean |attribution|."""
    return A.top_genes(_attr(spark, root), 20)


def beeswarm_points(spark: SparkSession, root: str) -> DataFrame:
    """Beeswarm data: attribution and value of every explained sample, top 20 genes."""
    return A.beeswarm(_attr(spark, root), 20)


def base_value(spark: SparkSession, root: str) -> DataFrame:
    """Expected margin over the background rows per drug."""
    _, _, means, intercepts, background = _setup(spark, root)
    return A.base_values(means, intercepts, background)


def waterfall_rows(spark: SparkSession, root: str) -> DataFrame:
    """Waterfall data of one susceptible and one non-susceptible test sample per drug."""
    explained, sets, means, intercepts, background = _setup(spark, root)
    attr = A.linear_attributions(explained, sets, means)
    examples = explained.groupBy("drug", F.col("label").alias("y")).agg(F.min("sample_id").alias("sample_id"))
    bases = A.base_values(means, intercepts, background)
    return A.waterfall(attr, examples, bases, 14)


# SQL: terms, background means and dense attributions.
ATTRIBUTION_SQL_PREFIX = r"""
WITH files AS (
  SELECT regexp_replace(file_name, '\.tsv$', '') AS sample_id, file_name FROM hit_files
  WHERE ends_with(file_name, '.tsv')
    AND list_contains(list_transform(string_split(header_line, chr(9)), lambda x: trim(x)), 'Element symbol')
),
pres AS (
  SELECT DISTINCT f.sample_id, trim(h.element_symbol) AS gene
  FROM gene_hits h JOIN files f USING (file_name)
  WHERE h.element_symbol IS NOT NULL
    AND trim(h.element_symbol) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', '<NA>', '#N/A')
),
w AS (SELECT drug, term AS gene, coef AS w FROM model_terms WHERE model = 'lr' AND term <> '(intercept)'),
b AS (SELECT drug, any_value(coef) AS b FROM model_terms WHERE model = 'lr' AND term = '(intercept)' GROUP BY drug),
bg AS (SELECT DISTINCT drug, sample_id FROM predictions
       WHERE split = 'cv' AND model = 'lr' AND sample_id IN (SELECT sample_id FROM files)),
ex AS (SELECT DISTINCT drug, sample_id, y FROM predictions
       WHERE split = 'test' AND model = 'lr' AND sample_id IN (SELECT sample_id FROM files)),
m AS (
  SELECT w.drug, w.gene, w.w,
         coalesce((SELECT count(*) FROM bg JOIN pres p USING (sample_id) WHERE bg.drug = w.drug AND p.gene = w.gene)
                  / nullif((SELECT count(*) FROM bg WHERE bg.drug = w.drug), 0)::DOUBLE, 0.0) AS m
  FROM w
),
attr AS (
  SELECT ex.drug, ex.sample_id, ex.y, m.gene,
         (CASE WHEN p.gene IS NULL THEN 0.0 ELSE 1.0 END) AS value,
         m.w * ((CASE WHEN p.gene IS NULL THEN 0.0 ELSE 1.0 END) - m.m) AS phi
  FROM ex JOIN m ON m.drug = ex.drug
  LEFT JOIN pres p ON p.sample_id = ex.sample_id AND p.gene = m.gene
),
base AS (
  SELECT b.drug, b.b + coalesce((SELECT sum(w * m) FROM m WHERE m.drug = b.drug), 0) AS base,
         (SELECT count(*) FROM bg WHERE bg.drug = b.drug)::BIGINT AS n_background
  FROM b
),
agg AS (
  SELECT drug, gene, avg(abs(phi)) AS mean_abs, avg(phi) AS mean, stddev_pop(phi) AS std FROM attr GROUP BY drug, gene
),
top AS (
  SELECT drug, gene, position, mean_abs FROM (
    SELECT drug, gene, mean_abs, row_number() OVER (PARTITION BY drug ORDER BY mean_abs DESC, gene)::BIGINT AS position FROM agg)
  WHERE position <= 20
)
"""

LINEAR_ATTRIBUTION_SQL = ATTRIBUTION_SQL_PREFIX + "SELECT drug, sample_id, gene, value, phi FROM attr"

ATTRIBUTION_IMPORTANCE_SQL = ATTRIBUTION_SQL_PREFIX + r"""
SELECT drug, gene, round_even(mean_abs, 6) AS mean_abs, round_even(mean, 6) AS mean, round_even(std, 6) AS std,
       floor(rank() OVER (PARTITION BY drug ORDER BY mean_abs DESC)
             + (count(*) OVER (PARTITION BY drug, mean_abs) - 1) / 2.0)::BIGINT AS rank
FROM agg
"""

TOP_FEATURES_BAR_SQL = ATTRIBUTION_SQL_PREFIX + "SELECT drug, gene, position, mean_abs FROM top"

BEESWARM_POINTS_SQL = ATTRIBUTION_SQL_PREFIX + r"""
SELECT a.drug, a.gene, a.sample_id, a.value, a.phi FROM attr a JOIN top t USING (drug, gene)
"""

BASE_VALUE_SQL = ATTRIBUTION_SQL_PREFIX + "SELECT drug, base, n_background FROM base"

WATERFALL_ROWS_SQL = ATTRIBUTION_SQL_PREFIX + r"""
, examples AS (SELECT drug, y, min(sample_id) AS sample_id FROM ex GROUP BY drug, y),
r AS (
  SELECT a.drug, a.sample_id, a.y, a.gene, a.phi,
         row_number() OVER (PARTITION BY a.drug, a.sample_id ORDER BY abs(a.phi) DESC, a.gene) AS rn
  FROM attr a JOIN examples e ON e.drug = a.drug AND e.sample_id = a.sample_id
),
g AS (
  SELECT drug, sample_id, y, least(rn, 15)::BIGINT AS position,
         CASE WHEN least(rn, 15) < 15 THEN any_value(gene) ELSE 'other' END AS feature, sum(phi) AS phi
  FROM r GROUP BY drug, sample_id, y, least(rn, 15)
)
SELECT g.drug, g.sample_id, g.y, g.position, g.feature, g.phi,
       base.base + sum(g.phi) OVER (PARTITION BY g.drug, g.sample_id ORDER BY g.position) AS cumulative
FROM g JOIN base USING (drug)
"""
