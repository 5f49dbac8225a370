"""Current state of every (stage, item) from the job log, kept by upsert.

The log arrives as a stream of events; rows can be repeated (same event id)
and logged up to a month late.  The stream

1. keeps, per (stage, item), the event with the latest ``finished_at``
   (ties: larger event id) and the set of distinct event ids, as a
   streaming aggregation in update mode; repeats and late arrivals are
   absorbed by the aggregation itself, nothing is dropped;
2. upserts the updated keys of every micro-batch into the status table.

The status table is a folder of update sets, one per micro-batch, each
written atomically into its own attempt folder; the current status of a
key is its row from the latest batch.  A batch replayed after a failure
writes the same rows again, so a restart never double counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrflow.sources.tables import TABLES

STATUS_COLUMNS = ["stage", "item", "status", "attempt", "finished_at", "output_bytes", "event_id", "n_attempts"]


def status_updates(events: DataFrame) -> DataFrame:
    """Streaming per-key latest event and the set of its distinct event ids.

    Repeated rows carry the same event id: ``max_by`` picks the same event
    either way and the id set holds it once, so no deduplication operator
    (and no watermark that would drop late arrivals) is needed.  The state
    per (stage, item) is one event plus its attempt ids, a handful.
    """
    latest = F.max_by(
        F.struct("status", "attempt", "finished_at", "output_bytes", "event_id"),
        F.struct("finished_at", "event_id"),
    )
    return events.groupBy("stage", "item").agg(latest.alias("e"), F.collect_set("event_id").alias("ids"))


def current_status(updates: DataFrame) -> DataFrame:
    """Collapse written update sets to one row per key: the latest batch wins."""
    latest = updates.groupBy("stage", "item").agg(F.max_by(F.struct(*STATUS_COLUMNS[2:]), F.col("batch_id")).alias("s"))
    return latest.select("stage", "item", *[F.col(f"s.{c}").alias(c) for c in STATUS_COLUMNS[2:]])


def track_status(spark: SparkSession, log_path: str, table_path: str, checkpoint: str,
                 file_glob: str | None = None) -> DataFrame:
    """Run the status stream over all available log files; return the current status table.

    ``log_path`` is the folder log files land in; ``file_glob`` narrows which
    of its files are log tables.
    """
    reader = spark.readStream.schema(TABLES["run_log"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    events = reader.parquet(log_path)
    updates = status_updates(events).select(
        "stage", "item", "e.status", "e.attempt", "e.finished_at", "e.output_bytes", "e.event_id",
        F.size("ids").cast("bigint").alias("n_attempts"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        folder = f"{table_path}/batch_id={batch_id}/write_id={uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(folder)

    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = spark.read.option("basePath", table_path).parquet(table_path)
    return current_status(written).select(*STATUS_COLUMNS)
