"""Readers of the raw inputs: parquet study tables, raw study files, hit-file listings."""

from amrflow.sources.exports import read_export
from amrflow.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table", "read_export"]
