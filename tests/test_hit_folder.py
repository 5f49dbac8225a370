"""The stream over raw hit files: own headers, typed values, failed files, restarts and late files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from amrflow.streaming.hit_folder import HIT_TYPES, load_hit_folder, typed_hits

# made-up hit files: usual order; other order, padded names, Windows line ends, odd values; no gene column; header only
FILES = {
    "1.10.tsv": "Contig id\tStart\tElement symbol\tType\nc1\t12\tblaA\tAMR\nc1\t12\tblaA\tAMR\n",
    "1.2.tsv": " Element symbol \tStart\t% Identity to reference\tClass\r\n blaB \tx\t99.5\tNA\r\n\t7\t1d\t\"q\r\n",
    "1.3.tsv": "Contig id\tStart\nc9\t5\n",
    "1.4.tsv": "Element symbol\tStart\n",
    "notes.txt": "Element symbol\nblaC\n",
}


def put(folder, *names):
    for name in names:
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.write(FILES[name])


def test_restarts_and_late_files_give_the_batch_table(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    paths = str(raw), str(tmp_path / "hits"), str(tmp_path / "checkpoint")
    put(raw, "1.10.tsv", "1.3.tsv", "notes.txt")
    hits, failed = load_hit_folder(spark, *paths)
    assert (hits.count(), failed.count()) == (2, 1)
    put(raw, "1.2.tsv", "1.4.tsv")
    os.utime(raw / "1.2.tsv", (0, 0))  # arrives late, with an old time
    load_hit_folder(spark, *paths, max_files_per_trigger=1)
    hits, failed = load_hit_folder(spark, *paths)  # nothing new
    got = sorted(hits.select("sample_id", "gene", "start", "type", "class", "pct_identity_to_reference").collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([
        ("1.10", "blaA", 12, "AMR", None, None), ("1.10", "blaA", 12, "AMR", None, None),
        ("1.2", "blaB", None, None, None, 99.5), ("1.2", None, 7, None, '"q', None)], key=str)
    assert [tuple(r) for r in failed.collect()] == [("1.3.tsv", "Contig id\tStart")]

    texts = spark.read.text(str(raw), wholetext=True, pathGlobFilter="*.tsv").select(
        F.col("_metadata.file_name").alias("file_name"), "value")
    batch = typed_hits(texts).filter("status = 'loaded'").select("sample_id", "gene", *HIT_TYPES)
    assert sorted(map(str, batch.collect())) == sorted(map(str, hits.collect()))


def test_files_of_a_batch_are_not_looked_up_in_a_task_each(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    for i in range(60):  # made-up hit files
        (raw / f"2.{i}.tsv").write_text("Element symbol\nblaA\n")
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()

    def newest_job():
        group = f"mark-{os.urandom(4).hex()}"
        context.setJobGroup(group, "marks a place among the jobs")
        context.parallelize([1], 1).count()
        return max(tracker.getJobIdsForGroup(group))

    before = newest_job()
    hits, _ = load_hit_folder(spark, str(raw), str(tmp_path / "hits"), str(tmp_path / "checkpoint"))
    jobs = [job for i in range(before + 1, newest_job()) if (job := tracker.getJobInfo(i))]
    assert jobs and max(tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds) < 60
    assert hits.count() == 60
