"""Gene presence/absence matrix, gene metadata, prevalence and summaries.

The canonical matrix is the long, sparse table ``(sample_id, gene)`` of
genes present; the dense 0/1 completion and the wide export are derived
from it for consumers that need them.  Sample counts always come from the
hit-file listing (every ``.tsv`` file, whatever its status), so genomes whose
file is header-only or failed still count in percentages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrflow.functions import clean_token
from amrflow.operators.grid import complete
from amrflow.operators.indexing import position_within
from amrflow.sources.hits import gene_rows, hit_file_index, hit_rows, presence

__all__ = [
    "file_status",
    "first_seen_metadata",
    "genes_per_sample",
    "dense_presence",
    "gene_sets",
    "prevalence",
    "matrix_summary",
    "gene_tokens",
    "scope_type_filter",
    "wide_matrix",
    "wide_blocks",
    "block_matrix",
    "presence",
    "hit_file_index",
]


def file_status(hits: DataFrame, listing: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """Validate each hit file: ``file_name, sample_id, status, n_rows, n_genes, n_hits``.

    ``n_rows`` counts distinct line numbers (re-delivered copies count once);
    ``n_genes`` distinct non-missing genes and ``n_hits`` distinct lines with
    a gene, both 0 for failed files.  Status is ``failed`` when the header
    lacks the gene column, ``empty`` without any gene, else ``ok``.  Rows are
    aggregated per file before meeting the listing, so the join moves one
    row per file.  ``found``, the presence table where it exists already,
    saves looking for the genes of each file again.
    """
    index = hit_file_index(listing)
    rows = hits.select("file_name", "line_no", clean_token("element_symbol").alias("gene"))
    if found is None:
        per_file = rows.groupBy("file_name").agg(
            F.count_distinct("line_no").alias("n_rows"),
            F.count_distinct("gene").alias("n_genes"),
            F.count_distinct(F.when(F.col("gene").isNotNull(), F.col("line_no"))).alias("n_hits"),
        )
    else:  # each row is moved once, and not once for every distinct count
        lines = rows.groupBy("file_name", "line_no").agg(F.bool_or(F.col("gene").isNotNull()).alias("hit"))
        genes = found.groupBy(F.concat("sample_id", F.lit(".tsv")).alias("file_name")).agg(F.count("gene").alias("n_genes"))
        per_file = lines.groupBy("file_name").agg(
            F.count("line_no").alias("n_rows"),
            F.count(F.when(F.col("hit"), F.col("line_no"))).alias("n_hits"),
        ).join(genes, "file_name", "left")
    joined = index.join(per_file, "file_name", "left")
    usable = F.col("usable")
    n_genes = F.when(usable, F.coalesce("n_genes", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    n_hits = F.when(usable, F.coalesce("n_hits", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    status = (
        F.when(~usable, F.lit("failed"))
        .when(n_genes == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_name",
        "sample_id",
        status.alias("status"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        n_genes.alias("n_genes"),
        n_hits.alias("n_hits"),
    )


def first_seen_metadata(hits: DataFrame, listing: DataFrame, first_files: DataFrame | None = None) -> DataFrame:
    """Metadata of each gene's first row in (file_name, line_no) order.

    ``min_by`` keyed on the gene is a partial aggregate: a gene present in
    almost every file is reduced on the map side before the shuffle.  The
    result is keyed by gene, never aligned by position.  ``first_files``
    (``gene, file_name``), where known, tells the first usable file of each
    gene: one row a gene picks the rows, instead of a join with the listing.
    """
    if first_files is None:
        rows = gene_rows(hits, hit_file_index(listing))
    else:
        rows = hits.withColumn("gene", clean_token("element_symbol")).join(first_files.select("gene", "file_name"), ["gene", "file_name"])
    meta = F.struct("type", "subtype", "class", "subclass")
    first = (
        rows.groupBy("gene")
        .agg(F.min_by(meta, F.struct("file_name", "line_no")).alias("m"))
    )
    return first.select("gene", "m.type", "m.subtype", "m.class", "m.subclass")


def genes_per_sample(hits: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct genes and hit lines per hit file's sample (0 for failed/empty)."""
    return file_status(hits, listing).select("sample_id", "n_genes", "n_hits")


def gene_sets(hits: DataFrame, listing: DataFrame) -> DataFrame:
    """``sample_id, status, genes``: every hit file with its sorted gene array.

    A genome carries a bounded number of resistance genes, so collecting
    its set is bounded per row.
    """
    status = file_status(hits, listing).select("sample_id", "status")
    sets = (
        presence(hits, hit_file_index(listing))
        .groupBy("sample_id")
        .agg(F.array_sort(F.collect_set("gene")).alias("genes"))
    )
    return status.join(sets, "sample_id", "left").select(
        "sample_id",
        "status",
        F.coalesce("genes", F.array().cast("array<string>")).alias("genes"),
    )


def dense_presence(hits: DataFrame, listing: DataFrame) -> DataFrame:
    """Every sample by every gene with ``present`` 0/1, and the sample status.

    The gene universe is the set of genes of usable files.  Each sample row
    carries its own gene set, so presence is tested in place after the
    completion instead of joining the product back to the sparse table.
    """
    sets = gene_sets(hits, listing)
    genes = presence(hits, hit_file_index(listing)).select("gene").distinct()
    grid = complete(sets, genes, ["gene"])
    return grid.select(
        "sample_id",
        "gene",
        "status",
        F.array_contains("genes", F.col("gene")).cast("int").alias("present"),
    )


def prevalence(hits: DataFrame, listing: DataFrame) -> DataFrame:
    """Per gene: first-seen metadata, samples carrying it, and % of all hit files.

    The percentage is over every hit file, including empty and failed ones,
    rounded half-even to 2 decimals.
    """
    index = hit_file_index(listing)
    n_files = index.count()
    counts = presence(hits, index).groupBy("gene").agg(F.count(F.lit(1)).alias("prevalence"))
    meta = first_seen_metadata(hits, listing)
    pct = F.bround(F.try_divide(F.col("prevalence") * F.lit(100.0), F.lit(float(n_files))), 2)
    return counts.join(meta, "gene", "left").select(
        "gene", "type", "subtype", "class", "subclass",
        F.col("prevalence").cast("bigint").alias("prevalence"),
        pct.alias("prevalence_pct"),
    )


def matrix_summary(hits: DataFrame, listing: DataFrame, core: float = 0.9, rare: float = 0.05,
                   counts: DataFrame | None = None) -> DataFrame:
    """One row: samples, genes, core genes (>= core·n), rare genes (<= rare·n), mean genes.

    ``counts`` has the ``prevalence`` of each gene, where it is known already.
    """
    index = hit_file_index(listing)
    n = index.count()
    if counts is None:
        counts = presence(hits, index).groupBy("gene").agg(F.count(F.lit(1)).alias("prevalence"))
    p = F.col("prevalence")
    return counts.agg(
        F.lit(n).cast("bigint").alias("n_samples"),
        F.count(F.lit(1)).cast("bigint").alias("n_genes"),
        F.count_if(p >= F.lit(core * n)).cast("bigint").alias("n_core"),
        F.count_if(p <= F.lit(rare * n)).cast("bigint").alias("n_rare"),
        F.try_divide(F.coalesce(F.sum(p), F.lit(0)).cast("double"), F.lit(float(n))).alias("mean_genes"),
    )


def gene_tokens(hits: DataFrame, listing: DataFrame) -> DataFrame:
    """Each cleaned gene with its distinct rows and distinct raw spellings."""
    rows = hit_rows(hits, hit_file_index(listing)).filter(F.col("gene").isNotNull())
    return rows.groupBy("gene").agg(
        F.count_distinct("file_name", "line_no").alias("n_rows"),
        F.count_distinct("element_symbol").alias("n_spellings"),
    )


def scope_type_filter(hits: DataFrame, listing: DataFrame, scope: str | None = "core",
                      types: str | None = "AMR,STRESS") -> DataFrame:
    """Distinct ``(file_name, line_no)`` of hit files matching scope and types.

    Both tests are case-insensitive; a null parameter applies no filter and
    a null value never matches.
    """
    rows = hit_rows(hits, hit_file_index(listing), usable_only=False)
    cond = F.lit(True)
    if scope is not None:
        cond = cond & (F.lower("scope") == F.lit(scope.lower()))
    if types is not None:
        items = [t.strip().lower() for t in types.split(",")]
        cond = cond & F.lower("type").isin(items)
    return rows.filter(F.coalesce(cond, F.lit(False))).select("file_name", "line_no").distinct()


def wide_matrix(hits: DataFrame, listing: DataFrame, max_genes: int = 10_000) -> DataFrame:
    """One row per sample, one 0/1 column per gene in sorted order (export only).

    The column list must be known when the plan is built, so the sorted gene
    names are fetched once; ``max_genes`` bounds that list (wide tables over
    large vocabularies should stay in long form).
    """
    index = hit_file_index(listing)
    genes_df = presence(hits, index).select("gene").distinct()
    n = genes_df.count()
    if n > max_genes:
        raise ValueError(f"{n} genes exceed max_genes={max_genes}; use wide_blocks or the long presence table")
    genes = [r.gene for r in genes_df.orderBy("gene").collect()]
    sets = gene_sets(hits, listing)
    cols = [F.array_contains("genes", F.lit(g)).cast("int").alias(g) for g in genes]
    return sets.select("sample_id", *cols)


def wide_blocks(hits: DataFrame, listing: DataFrame, width: int = 1_000) -> tuple[DataFrame, DataFrame]:
    """The wide matrix of any number of genes, cut into blocks of ``width`` columns: ``(index, cells)``.

    ``index`` tells each gene's ``block`` and ``place``, in byte order;
    ``cells`` has a row for each block and sample with the 0/1 columns ``g0``,
    ``g1``, ... of its places.  Names are in the index only, as those of genes
    may differ in case alone.  ``block_matrix`` gives a block its gene names.
    """
    found = presence(hits, hit_file_index(listing))
    place = position_within(found.select("gene").distinct(), [], ["gene"], name="at")
    index = place.select(F.expr(f"at div {width}").alias("block"), (F.col("at") % width).cast("int").alias("place"), "gene")
    held = found.join(index, "gene").groupBy("block", "sample_id").agg(F.collect_list("place").alias("places"))
    n_blocks = -(-index.count() // width)
    samples = hit_file_index(listing).select("sample_id").distinct()
    rows = samples.select(F.explode(F.expr(f"filter(sequence(0L, {n_blocks}L), b -> b < {n_blocks})")).alias("block"), "sample_id")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                present = np.zeros((width, batch.num_rows), np.int8)
                for row, places in enumerate(batch.column(2).to_pylist()):
                    present[places or [], row] = 1
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, present)],
                                                 ["block", "sample_id", *(f"g{i}" for i in range(width))])

    columns = ", ".join(f"g{i} tinyint" for i in range(width))
    return index, rows.join(held, ["block", "sample_id"], "left").mapInArrow(cells, f"block bigint, sample_id string, {columns}")


def block_matrix(index: DataFrame, cells: DataFrame, block: int) -> DataFrame:
    """One block of ``wide_blocks``: ``sample_id`` and a 0/1 column named after each of its genes."""
    names = index.filter(F.col("block") == block).orderBy("place").collect()  # at most the width of a block
    return cells.filter(F.col("block") == block).select("sample_id", *(F.col(f"g{r.place}").alias(r.gene) for r in names))
