"""Nearest neighbours, WARC archives and the corpus pipeline on small inputs."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from amrflow.llm import neighbours, warc
from amrflow.session import fresh_dir
from tests.conftest import sf_dir


def test_recall_of_nearest_neighbours(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 24)) + 2 * draw.normal(size=(12, 24))[draw.integers(0, 12, 3000)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 100 == 0, k=10).collect()
    hits = 0
    for q in range(0, 3000, 100):
        score = x @ x[q]
        score[q] = -np.inf
        best = set(np.argsort(-score)[:10].tolist())
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in own)
        hits += len(best & {r.vec_id for r in own})
    assert hits / 300 >= 0.9
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_queries_get_all_candidates_if_there_are_few(spark):
    # the vectors of 4 and 5 are equal, that of 7 comes twice
    x = {i: [float(i % 3), 1.0 - i, 0.5 * i * i] for i in range(10)} | {5: [1.0, -3.0, 8.0]}
    table = spark.createDataFrame([(i, v, 0) for i, v in [*x.items(), (7, x[7])]], "vec_id long, embedding array<double>, score int")
    got = neighbours.nearest(table, F.col("vec_id") < 3).collect()
    for q in range(3):
        want = sorted((-sum(a * b for a, b in zip(x[q], v)), i) for i, v in x.items() if i != q)
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [(-r.score, r.vec_id) for r in own] == want
    assert neighbours.nearest(table, F.lit(False)).count() == 0


@pytest.mark.parametrize("sf", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_recall_on_given_vectors(spark, sf):
    table = spark.read.parquet(f"{sf_dir(sf)}/embeddings.parquet")
    x = {r.vec_id: np.array(r.embedding, float) for r in table.collect()
         if r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    ids, rows = np.array(list(x)), np.array(list(x.values()))
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()}
    true = {(q, int(i)) for q in x if q % 20 == 0 for i in ids[np.argsort(-np.where(ids == q, -np.inf, rows @ x[q]), kind="stable")[:20]]}
    assert len(got) == len(true) and len(got & true) >= 0.95 * len(true)


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT", 1000)
    long = "é\r\n\r\nWARC/1.1\r\n" * 400
    pages = [(1, "u", long), (2, "u 2", long), (3, None, None), (4, "", ""), (5, "v", "short"), (6, "v", "short"), (None, "w", long)]
    folder = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    payloads, kinds = {}, {}
    for r in warc.read_archives(spark, folder).orderBy("record_id", "chunk").collect():
        payloads[r.record_id] = payloads.get(r.record_id, b"") + bytes(r.data)
        kinds[r.record_id] = (r.record_type, r.refers_to, r.payload_digest)
        if r.is_last and r.record_type == "response":
            assert r.digest_so_far == r.payload_digest == hashlib.sha256(payloads[r.record_id]).hexdigest()
    assert payloads == {"1": long.encode(), "2": b"", "3": b"", "4": b"", "5": b"short", "6": b"short", "": long.encode()}
    assert kinds["2"] == ("revisit", "1", hashlib.sha256(long.encode()).hexdigest())
    assert {k for k, v in kinds.items() if v[0] == "response"} == {"", "1", "3", "4", "5", "6"}


def test_records_carry_the_fields_their_type_requires(spark, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT", 100)
    folder = fresh_dir(spark, "archives")
    pages = [(1, "http://a.example/", "x" * 250), (2, None, "x" * 250), (3, "u", "")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    heads = []
    for row in spark.read.format("binaryFile").load(folder).where("length > 0").collect():
        heads += [head for head, _ in warc.records(io.BytesIO(gzip.decompress(row.content)))]
    assert sorted(h["warc-type"] for h in heads) == ["continuation", "continuation", "response", "response", "revisit"]
    for head in heads:
        written = dt.datetime.strptime(head["warc-date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
        assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(hours=1)
        assert head["warc-target-uri"] and head["warc-record-id"].startswith("<urn:")
        assert ("warc-profile" in head) == (head["warc-type"] == "revisit")
    parts = {h["warc-segment-number"]: h for h in heads if "warc-segment-number" in h}
    assert parts.keys() == {"1", "2", "3"}
    assert {parts[n]["warc-segment-origin-id"] for n in "23"} == {parts["1"]["warc-record-id"]}
    assert [parts[n].get("warc-segment-total-length") for n in "123"] == [None, None, "250"]


def test_broken_archives_are_refused():
    with pytest.raises(ValueError):
        list(warc.chunks(io.BytesIO(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: 9\r\n\r\nabc")))


def test_pipeline_stages_keep_clean_documents(spark):
    import corpus_pipeline

    folder = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).agg(F.countDistinct("doc_id")).first()[0] > 0.5 * docs.count()


def test_one_of_near_copies_stays_with_or_without_ids(spark):
    import corpus_pipeline

    texts = [" ".join(f"{c}{i * i % 97}" for i in range(40)) for c in "abc"]
    rows = [(None, texts[0]), (None, texts[0]), (7, texts[1]), (None, texts[1]), (5, texts[1]), (None, texts[2])]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(None, texts[0]), (5, texts[1]), (None, texts[2])]


def test_stages_leave_other_columns_alone_and_find_leaks_without_ids(spark, tmp_path):
    import corpus_pipeline

    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(1, "a plain text"), (2, "mail made.up@example.org now"), (None, item), (None, "another text"), (3, None), (4, "x " + item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "42.0 score", "7 predicted", "'r' row", "9 n_replaced", "'k' key")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        kept[name] = found.collect()
        assert all(tuple(r)[2:] == (42, 7, "r", 9, "k") for r in kept[name])
    assert {(r.doc_id, r.text) for r in kept["benchmark leaks"]} == set(rows[:2] + rows[3:5])
    assert len(kept["toxicity"]) == len(kept["personal data"]) == len(rows)


def test_stages_take_no_documents(spark, tmp_path):
    import corpus_pipeline

    for name, columns in {"benchmark": "item_id long, text string", "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
