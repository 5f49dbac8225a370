"""amrflow: Spark-native genotype-to-phenotype analytics.

DataFrame-in, DataFrame-out operators that curate lab susceptibility records
into labelled cohorts, turn per-genome resistance-gene hits into presence
matrices, count canonical k-mers of assemblies, split and select features,
fit and evaluate MLlib classifiers and explain them with Shapley attributions.

Layout:
  sources/    readers of the raw tables (hit files, assemblies, id lists)
  functions/  column expressions shared by operators (tokens, names, DNA)
  operators/  relational building blocks, one module per domain
  ml/         MLlib estimators, search and attribution of fitted models
  plans/      bound queries: functions of (spark, data_root) -> DataFrame
  streaming/  Structured Streaming ingest of hit rows and job logs
"""

__version__ = "0.1.0"
