"""Gene-hit queries against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from amrflow.operators import genes as G
from amrflow.plans import genes as P
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (P.hit_file_ingest, P.HIT_FILE_STATUS_SQL),
    (P.gene_tokens, P.GENE_TOKEN_COUNTS_SQL),
    (P.hits_scope_type_filter, P.SCOPE_TYPE_ROWS_SQL),
    (P.gene_first_seen_metadata, P.GENE_FIRST_SEEN_SQL),
    (P.genes_per_sample, P.GENES_PER_SAMPLE_SQL),
    (P.gene_presence_dense, P.DENSE_PRESENCE_SQL),
    (P.gene_prevalence, P.GENE_PREVALENCE_SQL),
    (P.gene_matrix_summary, P.GENE_MATRIX_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, sf):
    folder = sf_dir(sf)
    assert_same_rows(query(spark, folder), sql, folder)


HEADER = "\t".join([
    "Protein id", "Contig id", "Start", "Stop", "Strand", "Element symbol", "Element name",
    "Scope", "Type", "Subtype", "Class", "Subclass", "Method", "Target length",
    "Reference sequence length", "% Coverage of reference", "% Identity to reference",
    "Alignment length", "Closest reference accession", "Closest reference name",
    "HMM accession", "HMM description",
])


def _tiny(spark):
    listing = spark.createDataFrame([
        Row(file_name="a.tsv", byte_size=10, modified_at=None, header_line=HEADER),
        Row(file_name="b.tsv", byte_size=10, modified_at=None, header_line=HEADER.replace("Element symbol", "Element symbol ")),
        Row(file_name="empty.tsv", byte_size=5, modified_at=None, header_line=HEADER),
        Row(file_name="bad.tsv", byte_size=5, modified_at=None, header_line=HEADER.replace("Element symbol\t", "")),
        Row(file_name="a.tsv.tmp", byte_size=0, modified_at=None, header_line=HEADER),
    ], "file_name string, byte_size bigint, modified_at timestamp, header_line string")

    def hit(f, n, gene, cls):
        return Row(file_name=f, line_no=n, element_symbol=gene, scope="core", type="AMR",
                   subtype="AMR", **{"class": cls}, subclass="S")

    hits = spark.createDataFrame([
        hit("a.tsv", 2, "blaZ", "X"),
        hit("a.tsv", 3, " blaZ ", "X2"),
        hit("a.tsv", 3, " blaZ ", "X2"),  # re-delivered copy
        hit("b.tsv", 2, "blaA", "Y"),
        hit("b.tsv", 3, "blaZ", "W"),
        hit("b.tsv", 4, "NA", "Q"),
        hit("b.tsv", 5, "nan", "Q"),
        hit("b.tsv", 6, "", "Q"),
        hit("b.tsv", 7, None, "Q"),
        hit("bad.tsv", 2, None, "Q"),
    ], "file_name string, line_no int, element_symbol string, scope string, type string, "
       "subtype string, class string, subclass string")
    return hits, listing


def test_tiny_status_and_prevalence(spark):
    hits, listing = _tiny(spark)
    status = {r.file_name: (r.status, r.n_rows, r.n_genes) for r in G.file_status(hits, listing).collect()}
    assert status == {
        "a.tsv": ("ok", 2, 1),
        "b.tsv": ("ok", 6, 2),
        "empty.tsv": ("empty", 0, 0),
        "bad.tsv": ("failed", 1, 0),
    }
    prev = {r.gene: (r["class"], r.prevalence, r.prevalence_pct) for r in G.prevalence(hits, listing).collect()}
    # keyed by gene: blaZ takes its first row's class from a.tsv, not a position
    assert prev == {"blaZ": ("X", 2, 50.0), "blaA": ("Y", 1, 25.0)}
    tokens = {r.gene: (r.n_rows, r.n_spellings) for r in G.gene_tokens(hits, listing).collect()}
    assert tokens == {"blaZ": (3, 2), "blaA": (1, 1)}


def test_known_genes_save_shuffles_of_the_hits(spark):
    hits, listing = _tiny(spark)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    found = spark.createDataFrame([("a", "blaZ"), ("b", "blaA"), ("b", "blaZ")], "sample_id string, gene string")
    assert "Expand" in plan(G.file_status(hits, listing)) and "Expand" not in plan(G.file_status(hits, listing, found))
    first = F.broadcast(spark.createDataFrame([("blaZ", "a.tsv"), ("blaA", "b.tsv")], "gene string, file_name string"))
    meta = G.first_seen_metadata(hits, listing, first)
    assert plan(meta).count("Join") == 1 and {(r.gene, r["class"]) for r in meta.collect()} == {("blaZ", "X"), ("blaA", "Y")}


def test_tiny_dense_and_wide(spark):
    hits, listing = _tiny(spark)
    dense = G.dense_presence(hits, listing).collect()
    assert len(dense) == 4 * 2
    got = {(r.sample_id, r.gene): r.present for r in dense}
    assert got[("a", "blaZ")] == 1 and got[("a", "blaA")] == 0 and got[("bad", "blaZ")] == 0
    wide = G.wide_matrix(hits, listing)
    assert wide.columns == ["sample_id", "blaA", "blaZ"]
    rows = {r.sample_id: (r.blaA, r.blaZ) for r in wide.collect()}
    assert rows == {"a": (0, 1), "b": (1, 1), "empty": (0, 0), "bad": (0, 0)}


def test_wide_blocks_hold_any_number_of_genes(spark, tmp_path):
    # made-up genes, two of which differ in case alone; one file has none
    held = {"a": {f"gene{i}" for i in range(0, 50_000, 2)}, "b": {f"gene{i}" for i in range(1, 50_000, 2)} | {"GENE7"}, "c": set()}
    listing = spark.createDataFrame([(f"{s}.tsv", 1, None, HEADER) for s in held],
                                    "file_name string, byte_size bigint, modified_at timestamp, header_line string")
    rows = [(f"{s}.tsv", i, g, "core", "AMR", "AMR", "C", "S") for s, genes in held.items() for i, g in enumerate(sorted(genes))]
    hits = spark.createDataFrame(rows, "file_name string, line_no int, element_symbol string, scope string, type string, "
                                       "subtype string, class string, subclass string")
    index, cells = G.wide_blocks(hits, listing)
    index.write.parquet(f"{tmp_path}/index")
    cells.write.partitionBy("block").parquet(f"{tmp_path}/cells")
    index, cells = spark.read.parquet(f"{tmp_path}/index"), spark.read.parquet(f"{tmp_path}/cells")
    names = [r.gene for r in index.orderBy("block", "place").collect()]
    assert names == sorted(held["a"] | held["b"])
    found = {}
    for r in cells.collect():
        found.setdefault(r.sample_id, set()).update(names[r.block * 1000 + i] for i in range(1000) if r[f"g{i}"])
    assert {s: found.get(s) for s in held} == held
    last = G.block_matrix(index, cells, 50)
    assert last.columns == ["sample_id", names[50_000]] and last.count() == 3
    assert G.wide_blocks(hits.limit(0), listing)[1].isEmpty()
