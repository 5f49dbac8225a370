"""Sample names derived from file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def assembly_sample_name(col: Column | str) -> Column:
    """Drop a final ``.gz``, then one final ``.fna``/``.fasta``/``.fa`` (case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    no_gz = F.regexp_replace(c, r"\.gz$", "")
    return F.regexp_replace(no_gz, r"\.(fna|fasta|fa)$", "")


def hit_file_sample_id(col: Column | str) -> Column:
    """Sample id of a gene-hit file: the name without its ``.tsv`` suffix."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\.tsv$", "")
