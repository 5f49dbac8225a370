"""The corpus operators applied to the whole tables of a data folder.

Each function takes ``(spark, folder)`` and returns one row per document,
vector, page, match or piece, small enough to compare and store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrflow.llm import (
    byte_pairs, decontamination, filter_audit, language_model, manifest, neighbours, packing, pii, repeats, simhash,
    token_counts, toxicity, warc,
)
from amrflow.session import fresh_dir
from amrflow.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
SURROGATE_KEY = "corpus-release-1"  # keys the surrogates of these queries; keep a real one out of the code


def vocabulary_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.contained_items(read_table(spark, folder, "documents"),
                                           read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary_path())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of the tokenised documents in training sequences, with the checksum of its ids."""
    return packing.pack(read_table(spark, folder, "documents"), vocabulary_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    return pii.replace_personal_data(read_table(spark, folder, "documents"), SURROGATE_KEY)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return toxicity.score_toxicity(docs.select("doc_id", "text"), labels, held_out).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document as repeats of 200 bytes, and the checksum of the rest."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as their WARC records tell them after a round trip through archives."""
    pages = read_table(spark, folder, "pages")
    archive = fresh_dir(spark, "archives")
    warc.write_archives(pages, archive)
    kind = pages.schema["page_id"].dataType
    ends = warc.read_archives(spark, archive).where("is_last or record_type = 'revisit'")
    revisit = F.col("record_type") == "revisit"
    return ends.select(
        F.col("record_id").try_cast(kind).alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type", F.col("refers_to").try_cast(kind).alias("refers_to"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_texts(read_table(spark, folder, "documents"), held_out)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return byte_pairs.digests(byte_pairs.decode(byte_pairs.encode(read_table(spark, folder, "documents"), ranks), ranks))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the dataset's manifest, and whether it still verifies.

    A fifth of the documents is checked with its text in lower case, which must
    not verify if that changed anything.
    """
    docs = read_table(spark, folder, "documents")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    shown = manifest.row_digest(["doc_id", "source", "lang", "n_chars", F.translate("text", letters, letters.lower())])
    leaves = docs.select("doc_id", "source", manifest.row_digest(["doc_id", "source", "lang", "n_chars", "text"]).alias("leaf"),
                         F.when(altered, shown).alias("shown"))
    proved = manifest.build_manifest(leaves, "source", "doc_id", "leaf")
    folded = manifest.folded_root(F.coalesce("shown", "leaf"), "path")
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest("path").alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from every source, in all orders."""
    return filter_audit.audit_filters(filter_audit.failed_filters(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
