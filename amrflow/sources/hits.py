"""Gene-hit files: the folder listing and the rows of every file.

A hit folder holds one tab-separated file per annotated genome.  The listing
(``file_name, byte_size, modified_at, header_line``) gives every file with the
header found in it; the rows table (``file_name, line_no`` + 22 tool columns,
all text) gives the data lines.  The sample dimension comes from the listing,
never from the rows, so header-only and unreadable files still appear.

Files whose header lacks ``Element symbol`` cannot say which gene they hit:
they are *failed* and kept apart (quarantined) from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrflow.functions import clean_token, hit_file_sample_id

GENE_COLUMN = "Element symbol"


def hit_file_index(listing: DataFrame) -> DataFrame:
    """One row per ``.tsv`` file: ``file_name, sample_id, header_names, usable``.

    Header names are the tab-split header line, each trimmed, so a padded
    ``Element symbol `` still counts.  Stray names (``.tsv.tmp`` and the
    like) are not hit files.
    """
    names = F.transform(F.split(F.col("header_line"), "\t"), lambda x: F.trim(x))
    return (
        listing.filter(F.col("file_name").endswith(".tsv"))
        .select(
            "file_name",
            hit_file_sample_id("file_name").alias("sample_id"),
            names.alias("header_names"),
        )
        .withColumn("usable", F.array_contains("header_names", GENE_COLUMN))
    )


def hit_rows(hits: DataFrame, index: DataFrame, usable_only: bool = True) -> DataFrame:
    """Hit rows joined to their file, with the cleaned ``gene`` column.

    The join keeps only rows of listed ``.tsv`` files; with ``usable_only``
    rows of failed files are dropped too.  The listing is one row per file
    and far smaller than the rows, so Catalyst broadcasts it when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    files = index.filter(F.col("usable")) if usable_only else index
    return hits.withColumn("gene", clean_token("element_symbol")).join(
        files.select("file_name", "sample_id", "usable"), "file_name"
    )


def gene_rows(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Rows of usable files that name a gene: ``file_name, line_no, sample_id, gene``."""
    return (
        hit_rows(hits, index)
        .filter(F.col("gene").isNotNull())
        .select("file_name", "line_no", "sample_id", "gene", "type", "subtype", "class", "subclass")
    )


def presence(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Long presence table: distinct ``(sample_id, gene)`` of usable files.

    Repeated rows and repeated genes of a file collapse here; the distinct
    is computed with partial aggregation on the map side, so a gene present
    in nearly every genome does not concentrate rows before the shuffle.
    """
    return gene_rows(hits, index).select("sample_id", "gene").distinct()
