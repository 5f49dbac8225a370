"""Id lists, run manifest, resume worklist and the two streams."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from amrflow.operators import runlog as R
from amrflow.plans import runlog as P
from amrflow.sources.tables import read_table, table_path
from amrflow.streaming.hits import ingest_hits
from amrflow.streaming.runlog import track_status
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (P.genome_id_list, P.GENOME_ID_LIST_SQL),
    (P.run_manifest, P.RUN_MANIFEST_SQL),
    (P.resume_worklist, P.RESUME_WORKLIST_SQL),
    (P.run_log_stream_status, P.RUN_STATUS_SQL),
    (P.hit_stream_ingest, P.HIT_STREAM_PRESENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, sf):
    folder = sf_dir(sf)
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize("query,table", [(P.hit_stream_ingest, "gene_hits"), (P.run_log_stream_status, "run_log")],
                         ids=["hit_stream_ingest", "run_log_stream_status"])
def test_streams_read_tables_of_several_files(spark, tmp_path, query, table):
    whole = sf_dir("sf0.001")
    shutil.copy(table_path(whole, "hit_files"), tmp_path)
    spark.read.parquet(table_path(whole, table)).repartition(3).write.parquet(table_path(str(tmp_path), table))
    found = query(spark, str(tmp_path))
    assert found.count() > 0 and found.exceptAll(query(spark, whole)).isEmpty()
    assert found.count() == query(spark, whole).count()


def test_id_list_keeps_text_and_fails_when_empty(spark):
    lines = spark.createDataFrame([("470.1550",), (" 470.1550 \r",), ("",), ("  \t",), ("470.2",)], "line string")
    assert [r.sample_id for r in R.genome_id_list(lines).collect()] == ["470.1550", "470.2"]
    with pytest.raises(ValueError):
        R.genome_id_list(spark.createDataFrame([("  ",)], "line string"))


def test_force_lists_everything(spark):
    folder = sf_dir("sf0.01")
    ids = R.requested_ids(read_table(spark, folder, "id_lines")).count()
    forced = R.resume_worklist(read_table(spark, folder, "id_lines"), read_table(spark, folder, "run_log"), force=True)
    assert forced.count() == 3 * ids


def _split_copy(src: str, dst: str, spark, n: int) -> list[str]:
    """Copy a parquet table into ``n`` separate part files to arrive one by one."""
    df = spark.read.parquet(src)
    folders = []
    for i, part in enumerate(df.randomSplit([1.0] * n, seed=5)):
        path = f"{dst}/part{i}"
        part.coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def test_streams_restart_without_double_counting(spark):
    folder = sf_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="amrflow-stream-")
    staging, incoming = f"{work}/staging", f"{work}/incoming"
    os.makedirs(incoming)
    parts = _split_copy(table_path(folder, "run_log"), staging, spark, 3)
    listing_parts = _split_copy(table_path(folder, "gene_hits"), f"{work}/hits_staging", spark, 2)
    hits_in = f"{work}/hits_incoming"
    os.makedirs(hits_in)

    def arrive(src_folder, dst, tag):
        for name in os.listdir(src_folder):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(src_folder, name), os.path.join(dst, f"{tag}-{name}"))

    # first run sees one part, restarts see the rest; the checkpoint carries state
    arrive(parts[0], incoming, "a")
    track_status(spark, incoming, f"{work}/status", f"{work}/ckpt")
    arrive(parts[1], incoming, "b")
    arrive(parts[2], incoming, "c")
    track_status(spark, incoming, f"{work}/status", f"{work}/ckpt")
    final = track_status(spark, incoming, f"{work}/status", f"{work}/ckpt")
    assert_same_rows(final, P.RUN_STATUS_SQL, folder)

    listing = read_table(spark, folder, "hit_files")
    arrive(listing_parts[0], hits_in, "a")
    ingest_hits(spark, hits_in, listing, f"{work}/presence", f"{work}/hckpt")
    arrive(listing_parts[1], hits_in, "b")
    ingest_hits(spark, hits_in, listing, f"{work}/presence", f"{work}/hckpt")
    final_hits = ingest_hits(spark, hits_in, listing, f"{work}/presence", f"{work}/hckpt")
    assert_same_rows(final_hits, P.HIT_STREAM_PRESENCE_SQL, folder)
