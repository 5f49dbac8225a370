"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into ``max_distance + 1`` blocks.  Two fingerprints that
differ in at most ``max_distance`` bits agree on a whole block (pigeonhole), so
a join on blocks finds every close pair and the bit distance confirms it.

A block value shared by many different fingerprints would give a pair for each
two of them.  Members of such crowded blocks are linked through the codes one
bit away instead: two fingerprints within two bits share such a code, and all
holders of a code are within two bits of each other, so the work is linear and
no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrflow.operators.components import connected_components
from amrflow.session import ensure_checkpoint_dir

CROWDED = 64  # fingerprints that share a block value before they are linked by codes


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased words of ``text``; 0 when there are none."""
    import numpy as np
    import xxhash

    words = (text or "").encode().lower().split()  # bytes: lowers A-Z, splits at ASCII white space
    if not words:
        return 0
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    else:
        grams, n = [b" ".join(words)], 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), "<u8", n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    over_half = bits.sum(axis=0, dtype=np.int64) * 2 > n
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["k", "f"])

    found = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(run, f"k {kind}, f long")
    return found.select(F.col("k").alias(key), F.col("f").alias("fingerprint"))


def links(codes: DataFrame, max_distance: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints in ``codes.f`` that connect all close ones.

    Fingerprints in uncrowded blocks give every close pair, those in crowded
    blocks a star for each shared code, which connects the same fingerprints.
    """
    width = -(-64 // (max_distance + 1))
    blocks = codes.select("f", F.explode(F.array(*(
        F.struct(F.lit(i).alias("no"),
                 F.shiftrightunsigned("f", i * width).bitwiseAND((1 << min(width, 64 - i * width)) - 1).alias("part"))
        for i in range(max_distance + 1)))).alias("block"))
    shared = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    held = blocks.join(shared, "block")
    few = held.where(F.col("n") <= crowded).select("block", "f")
    close = (few.withColumnRenamed("f", "a").join(few.withColumnRenamed("f", "b"), "block")
             .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
             .select("a", "b"))
    many = held.where(F.col("n") > crowded).select("f").distinct()
    near = F.array(F.col("f"), *(F.col("f").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))
    # at most 65 fingerprints lie within one bit of a code, so each set is small
    stars = (many.select("f", F.explode(near).alias("code")).groupBy("code").agg(F.collect_set("f").alias("all"))
             .where(F.size("all") > 1)
             .select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b"))
    return close.union(stars).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest ``key`` that a chain of fingerprints at
    most ``max_distance`` (0 to 2) bits apart reaches.  Null, empty and blank
    texts have fingerprint 0 and are linked like any other.  A row without a
    key gets a component like the rest and never names one, so its
    ``component_id`` is null if no row of its component has a key.  Repeated
    rows are returned each; other columns are ignored.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    ensure_checkpoint_dir(docs.sparkSession)
    coded = fingerprints(docs, shingle, key, text).select(F.col(key).alias("k"), F.col("fingerprint").alias("f"))
    coded = coded.checkpoint()
    codes = coded.groupBy("f").agg(F.min("k").alias("least"))
    found = connected_components(links(codes.select("f"), max_distance), "a", "b")
    members = codes.join(found.withColumnRenamed("node", "f"), "f", "left").withColumn(
        "component", F.coalesce("component", "f"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = members.join(least, "component").select("f", "component_id")
    return coded.join(named, "f").select(
        F.col("k").alias(key), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
