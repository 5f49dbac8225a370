"""Typed hit table from the annotation tool's raw files, loaded as they arrive in their folder.

Every file is read whole and by its own header, so tools of different versions
may write into one folder.  One stream writes both the hits and the files that
can't say which gene they hit, in one commit per batch: a restart neither loses
nor doubles a file, and a failed file is never half loaded.

Files should be moved into the folder when complete; a file is loaded once,
under its path, and later changes to it are not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amrflow.functions import clean_token, hit_file_sample_id
from amrflow.sources.files import hit_file_lines, hit_values
from amrflow.sources.hits import GENE_COLUMN

HIT_TYPES = {
    "type": "string", "class": "string", "subclass": "string", "method": "string", "contig_id": "string",
    "start": "bigint", "stop": "bigint", "target_length": "bigint", "pct_identity_to_reference": "double",
}
# Spark looks up the files of every batch again, and unless this is lower, in a task for each file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def typed(column: str, kind: str) -> Column:
    """A cleaned value of the wanted type; null where a number column holds other text."""
    value = clean_token(column)
    return value if kind == "string" else F.when(value.rlike(NUMBER), value).try_cast("double" if kind == "double" else "decimal(38,6)").try_cast(kind)


def typed_hits(texts: DataFrame) -> DataFrame:
    """Rows of whole hit files (``file_name, value``), and one row for each file without a gene column.

    ``status`` tells them apart: ``loaded`` rows carry ``sample_id``, ``gene``
    and the columns of ``HIT_TYPES``, ``failed`` ones the file's name and header.
    """
    usable = F.array_contains(F.transform(F.split("header_line", "\t"), lambda h: F.trim(h)), GENE_COLUMN)
    lines = hit_file_lines(texts).withColumn("status", F.when(usable, "loaded").otherwise("failed")).filter(
        "if(status = 'loaded', line_no > 1 and line <> '', line_no = 1)")
    values = lines.select("file_name", "header_line", "status", *hit_values())
    return values.select(
        hit_file_sample_id("file_name").alias("sample_id"),
        *(F.when(F.col("status") == "loaded", value).alias(name) for name, value in [
            ("gene", clean_token("element_symbol")), *((c, typed(c, kind)) for c, kind in HIT_TYPES.items())]),
        "file_name", F.when(F.col("status") == "failed", F.col("header_line")).alias("header_line"), "status")


def load_hit_folder(spark: SparkSession, path: str, out_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Load all ``.tsv`` files that arrived in ``path`` since the last run; return all hits and all failed files.

    Late files count whatever their modification time is.  For that the stream
    remembers the path of every file.
    """
    reader = spark.readStream.option("pathGlobFilter", "*.tsv").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    texts = reader.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), "value")
    rows = typed_hits(texts)
    listed = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        rows.writeStream.format("parquet").partitionBy("status").option("path", out_path).option(
            "checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, listed)
    written = spark.read.schema(rows.schema).parquet(out_path)
    return (written.filter("status = 'loaded'").select("sample_id", "gene", *HIT_TYPES),
            written.filter("status = 'failed'").select("file_name", "header_line"))
