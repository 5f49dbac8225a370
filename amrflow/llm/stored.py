"""Intermediate results kept as tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from amrflow.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table and read back.

    This cuts its lineage, survives lost executors, and tells Spark its size, so
    a join can choose how to meet it.
    """
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
