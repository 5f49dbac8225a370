"""Benchmark items that occur inside documents, found by containment MinHash.

Hash values of word shingles stand for the shingles.  An item counts as
contained if a share ``threshold`` of its shingles is in the document, so at
most ``(1 - threshold) * n`` of its ``n`` shingles may be missing, and one more
than that many of its smallest hashes always include one the document has.
Items are partitioned by size, in powers of two, and each partition keeps as
many smallest hashes as its largest item needs: no contained item is missed,
however long the document.  The true shingles then decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrflow.llm.stored import stored

BLOCK = 200_000  # sketch hashes sent to the tasks at once


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(name: str, size: int, of) -> Column:
    """``of`` the words of each run of ``size`` words in array column ``name``."""
    return F.transform(F.sequence(F.lit(0), F.size(name) - size), lambda i: of(*(F.col(name)[i + j] for j in range(size))))


def _texts(name: str, size: int) -> Column:
    return F.array_distinct(_shingles(name, size, lambda *w: F.concat_ws(" ", *w)))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle: int = 5,
                    key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """``key``, ``item_key``, ``shared``, ``shingles`` and ``containment`` for each item found in a document.

    ``shingles`` is the item's number of different shingles, ``shared`` how
    many the document holds.  Texts are compared by lower-cased words.  An item
    of fewer than ``shingle`` words is looked for as a whole; null texts and
    those without words match nothing.  Rows without a key are left out; rows that repeat a key
    give its best match.  Other columns are ignored.
    """
    lengths = items.where(F.col(item_key).isNotNull()).select(F.size(words(F.col(item_text))).alias("n")).where(
        F.col("n").between(1, shingle - 1)).distinct().collect()
    found = [_contained(docs, items.where(F.size(words(F.col(item_text))) == n), threshold, n, key, text, item_key, item_text)
             for n in sorted(r.n for r in lengths)]
    return reduce(DataFrame.union, found, _contained(docs, items, threshold, shingle, key, text, item_key, item_text))


def _contained(docs: DataFrame, items: DataFrame, threshold: float, shingle: int, key: str, text: str, item_key: str,
               item_text: str) -> DataFrame:
    """``contained_items`` for the items of at least ``shingle`` words."""
    cut = items.select(F.col(item_key).alias("item"), words(F.col(item_text)).alias("w")).where(
        F.col("item").isNotNull() & (F.size("w") >= shingle))
    cut = cut.select("item", _texts("w", shingle).alias("item_shingles"),
                     F.array_sort(F.array_distinct(_shingles("w", shingle, F.xxhash64))).alias("hashes"))
    size_class = F.pow(2.0, F.ceil(F.log2(F.size("hashes"))))
    kept = (F.floor(size_class * (1 - threshold) + 1e-9) + 1).cast("int")
    sketches = cut.select("item", F.explode(F.slice("hashes", F.lit(1), kept)).alias("gram"))
    sketches = stored(sketches, "sketches")
    blocks = -(-sketches.count() // BLOCK) or 1

    cut_docs = docs.select(F.col(key).alias("doc"), words(F.col(text)).alias("w")).where(
        F.col("doc").isNotNull() & (F.size("w") >= shingle))
    grams = cut_docs.select("doc", F.explode(_shingles("w", shingle, F.xxhash64)).alias("gram"))
    block = F.pmod(F.xxhash64("gram", "item"), F.lit(blocks))
    found = reduce(DataFrame.union, (
        grams.join(F.broadcast(sketches.where(block == b)), "gram").select("doc", "item") for b in range(blocks)))
    candidates = stored(found.groupBy("doc").agg(F.collect_set("item").alias("items")), "candidates")

    pairs = (docs.select(F.col(key).alias("doc"), F.col(text).alias("t"))
             .join(candidates, "doc")
             .select("doc", "items", words(F.col("t")).alias("w")).where(F.size("w") >= shingle)
             .select("doc", _texts("w", shingle).alias("held"), F.explode("items").alias("item"))
             .join(cut.select("item", "item_shingles"), "item")
             .select("doc", "item", F.size("item_shingles").alias("shingles"),
                     F.size(F.array_intersect("held", "item_shingles")).alias("shared")))
    share = F.col("shared") / F.col("shingles")
    best = pairs.where(share >= threshold).groupBy("doc", "item").agg(
        F.max(F.struct(share.alias("containment"), "shared", "shingles")).alias("best"))
    return best.select(F.col("doc").alias(key), F.col("item").alias(item_key),
                       "best.shared", "best.shingles", "best.containment")
