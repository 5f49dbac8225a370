"""Requested-genome id lists, the processing run log and incremental resume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrflow.functions import trim_blank

# Stages of the per-genome processing chain, in order.
STAGES = ["fetch", "annotate", "kmer_count"]
# Statuses that mean a stage produced (or already had) its output.
COMPLETE_STATUSES = ["downloaded", "skipped", "done", "cached"]


def requested_ids(id_lines: DataFrame) -> DataFrame:
    """Distinct non-blank ids, trimmed of spaces, tabs, CR and LF, kept as text."""
    ids = id_lines.select(trim_blank("line").alias("sample_id"))
    return ids.filter(F.col("sample_id") != "").distinct()


def genome_id_list(id_lines: DataFrame) -> DataFrame:
    """Sorted requested ids; an empty list is an error (nothing to process)."""
    ids = requested_ids(id_lines)
    if ids.isEmpty():
        raise ValueError("the requested-genome id list is empty")
    return ids.orderBy("sample_id")


def run_manifest(run_log: DataFrame) -> DataFrame:
    """Distinct events and items per (stage, status), plus per-stage ``all`` totals.

    Re-delivered log rows share their event id and count once.  Both levels
    come from one grouping-sets aggregation.
    """
    agg = run_log.groupingSets([["stage", "status"], ["stage"]], "stage", "status").agg(
        F.count_distinct("event_id").cast("bigint").alias("n_events"),
        F.count_distinct("item").cast("bigint").alias("n_items"),
        F.grouping("status").alias("_total"),
    )
    return agg.select(
        "stage",
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("status")).alias("status"),
        "n_events", "n_items",
    )


def resume_worklist(id_lines: DataFrame, run_log: DataFrame, force: bool = False,
                    stages: list[str] | None = None) -> DataFrame:
    """Per stage, the requested ids without a recorded non-empty output.

    An item is complete for a stage when the log has an event of that stage
    with a completing status and ``output_bytes > 0``.  With ``force`` every
    requested id is listed for every stage.
    """
    stages = stages or STAGES
    ids = requested_ids(id_lines)
    todo = ids.select(F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"), "sample_id")
    if force:
        return todo.select("stage", "sample_id")
    done = (
        run_log.filter(F.col("status").isin(COMPLETE_STATUSES) & (F.col("output_bytes") > 0))
        .select("stage", F.col("item").alias("sample_id"))
        .distinct()
    )
    return todo.join(done, ["stage", "sample_id"], "left_anti").select("stage", "sample_id")
