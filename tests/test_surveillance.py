"""Surveillance queries and k-mer vectors against their SQL statements, and the quarantine of unreadable hit files."""

from __future__ import annotations

import pytest

from amrflow.plans import genes
from tests.conftest import sf_dir


def test_failed_hit_files_are_quarantined(spark, tmp_path):
    out = str(tmp_path / "ingest")
    status = genes.hit_file_ingest(spark, sf_dir("sf0.01"), out)
    failed = {r.file_name for r in status.filter("status = 'failed'").collect()}
    kept_apart = spark.read.parquet(out + "/quarantine").collect()
    assert failed and {r.file_name for r in kept_apart} == failed
    assert all("Element symbol" not in [h.strip() for h in r.header_line.split("\t")] for r in kept_apart)
    assert spark.read.parquet(out + "/files").filter("status = 'failed'").isEmpty()
