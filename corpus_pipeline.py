"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  All but the last
return documents with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amrflow.llm.decontamination import contained_items
from amrflow.llm.packing import pack
from amrflow.llm.pii import replace_personal_data
from amrflow.llm.queries import SURROGATE_KEY, vocabulary_path
from amrflow.llm.simhash import near_duplicates
from amrflow.llm.stored import stored
from amrflow.llm.toxicity import score_toxicity
from amrflow.sources.tables import read_table


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``used`` under names that no operator adds, and the columns to select at the end."""
    names = {c: c if c in used else f"column {i} of the documents" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(f"`{new}`").alias(c) for c, new in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models, learnt from the labelled ones, don't reject.

    Null and empty texts stay; repeated rows are judged alike.
    """
    docs, columns = _set_aside(docs, "doc_id", "text")
    return score_toxicity(docs, read_table(spark, folder, "labels")).where("predicted = 0").select(columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each group of near copies, or one without an id if none has any.

    Empty and null texts are copies of each other; of repeated rows one stays.
    """
    docs, columns = _set_aside(docs, "doc_id", "text")
    numbered = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(numbered, key="row").join(numbered.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"]
    kept = stored(groups.groupBy("component_id").agg(first.alias("row")).select("row"), "kept-documents")
    # The rows kept grow with the corpus, so they are never sent to every task.
    return numbered.join(kept.hint("merge"), "row").select(columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item.

    Documents without an id are told apart by their text; null and empty texts stay.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.sha2("text", 256))
    named = docs.select(key.alias("key"), "text")
    leaks = contained_items(named, read_table(spark, folder, "benchmark"), key="key").select("key").distinct()
    docs, columns = _set_aside(docs, "doc_id", "text")
    return docs.join(stored(leaks, "leaks"), key == F.col("key"), "left_anti").select(columns)


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates in place of personal data and secrets; ``n_chars``, if any, follows the text."""
    docs, columns = _set_aside(docs, "text", "n_chars")
    changed = replace_personal_data(docs, SURROGATE_KEY)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(
            F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
