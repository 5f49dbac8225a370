"""Shared fixtures: one local session and a comparison against DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from amrflow.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    scratch = tempfile.mkdtemp(prefix="amrflow-test-")
    extra["spark.sql.warehouse.dir"] = os.path.join(scratch, "warehouse")
    # tests name their own shared folder; a cluster session brings its own
    extra["spark.checkpoint.dir"] = os.path.join(scratch, "checkpoints")
    session = build_session("local[4]", 8, "amrflow-tests", extra)
    yield session
    session.stop()


TABLE_NAMES = [
    "genome_records", "assay_records", "id_lines", "fetch_failures", "hit_files", "gene_hits",
    "assembly_records", "region_assemblies", "run_log", "predictions", "model_terms", "param_space",
]


def duckdb_result(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    df = con.execute(sql).df()
    con.close()
    return df


def _norm(v):
    import datetime as dt

    if v is None:
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        return _norm(v.item())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf, columns):
    import pandas as pd

    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(x, (list, tuple, dict)) and getattr(x, "ndim", 0) == 0
                                  and pd.isna(x)) else _norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, sql: str, folder: str, tol: float = 1e-6):
    """Spark result and DuckDB result hold the same multiset of rows."""
    expected = duckdb_result(sql, folder)
    columns = spark_df.columns
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    got_rows = sorted(got_rows, key=repr)
    exp_rows = rows_of(expected, columns)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    for g, e in zip(got_rows, exp_rows):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)
