"""Incremental ingest of newly arriving gene-hit rows into the long presence table.

New hit rows arrive as parquet files in a folder; the hit-file listing is a
static table.  Each micro-batch keeps rows of usable files, cleans the gene
symbol and drops (sample_id, gene) pairs already seen, using the stream's
deduplication state.  The parquet file sink appends with exactly-once
semantics: a restart from the checkpoint replays only uncommitted batches and
readers see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrflow.functions import clean_token
from amrflow.sources.hits import hit_file_index
from amrflow.sources.tables import TABLES


def presence_stream(hits_stream: DataFrame, listing: DataFrame) -> DataFrame:
    """Streaming ``(sample_id, gene)`` of usable files, each pair once."""
    usable = hit_file_index(listing).filter("usable").select("file_name", "sample_id")
    rows = hits_stream.select("file_name", clean_token("element_symbol").alias("gene")).filter(
        F.col("gene").isNotNull()
    )
    return rows.join(usable, "file_name").select("sample_id", "gene").dropDuplicates(["sample_id", "gene"])


def ingest_hits(spark: SparkSession, hits_path: str, listing: DataFrame, out_path: str,
                checkpoint: str, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Run the ingest until all available input is processed; return the presence table.

    ``hits_path`` is the folder new hit files land in; ``file_glob`` narrows
    which of its files are hit tables.
    """
    reader = spark.readStream.schema(TABLES["gene_hits"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = presence_stream(reader.parquet(hits_path), listing)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out_path)
