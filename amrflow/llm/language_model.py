"""Probability of documents under a context-tree model learnt from the corpus, with a word-frequency baseline.

Spark counts every string of DEPTH + 1 bytes and every word of the training
texts.  Every context that occurs is a node of the tree, so the model grows with
the corpus; it is kept as a table of strings and worked out one subtree at a
time.  Frequent strings and words are looked up in the task that reads the text,
and all others are joined with their tables.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrflow.llm.context_tree import log10_probabilities, subtree_roots, top
from amrflow.llm.stored import stored

DEPTH = 5  # bytes of the longest context
FREQUENT = 1 << 16  # words looked up in the tasks
FREQUENT_STRINGS = 1 << 20  # strings looked up in the tasks
BYTES = 1 << 22  # text bytes handled at once
STRINGS = 1 << 21  # different strings a task gathers before it hands them on


def _parts(texts: list[bytes], size: int = BYTES) -> Iterator[tuple]:
    """Byte arrays of whole texts, each after DEPTH zero bytes and before one, with their starts."""
    import numpy as np

    held, starts, at = [], [], 0
    for text in texts:
        held += [bytes(DEPTH), text, b"\0"]
        starts.append(at + DEPTH)
        at += DEPTH + len(text) + 1
        if at >= size:
            yield np.frombuffer(b"".join(held), np.uint8), starts
            held, starts, at = [], [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), starts


def _codes(data, starts):
    """Codes of the strings of DEPTH + 1 bytes that end at each place, and whether that is in a text or at its end."""
    import numpy as np

    codes = np.zeros(len(data) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        codes = codes << np.uint64(8) | data[i:len(data) - DEPTH + i]
    scored = np.ones(len(codes), bool)
    scored[(np.array(starts[1:], np.int64)[:, None] + np.arange(-DEPTH, 0)).ravel() - DEPTH] = False
    return codes.view(np.int64), scored


def _merged(parts: list[tuple]) -> tuple:
    import numpy as np

    codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([n for _, n in parts]), len(codes)).astype(np.int64)


def byte_strings(texts: DataFrame) -> DataFrame:
    """``code`` and ``n`` of every string of DEPTH + 1 lower-cased bytes in column ``t``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        held: list[tuple] = []

        def give() -> pa.RecordBatch:
            codes, n = held.pop()
            return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])

        for batch in batches:
            for data, starts in _parts([v.as_py().encode().lower() for v in batch.column(0)]):
                codes, scored = _codes(data, starts)
                held = [_merged([*held, np.unique(codes[scored], return_counts=True)])]
                if len(held[0][0]) > STRINGS:
                    yield give()
        if held:
            yield give()

    return texts.select("t").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Codes and counts of whole subtrees, some at a time, from rows sorted by subtree."""
    import numpy as np

    held, size = [], 0
    for batch in batches:
        codes, n = (batch.column(i).to_numpy() for i in (0, 1))
        if size + len(codes) > STRINGS and len(codes):
            tree = codes >> 8 & 0xffff
            before = held[-1][0][-1] >> 8 & 0xffff if held else tree[0]
            ends = np.flatnonzero(tree != np.concatenate([[before], tree[:-1]]))
            if len(ends):
                yield tuple(map(np.concatenate, zip(*held, (codes[:ends[-1]], n[:ends[-1]]))))
                held, size, codes, n = [], 0, codes[ends[-1]:], n[ends[-1]:]
        if len(codes):
            held.append((codes, n))
            size += len(codes)
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def price_strings(strings: DataFrame) -> DataFrame:
    """``code``, ``n`` and ``cost``, the log10 probability of the last byte, of strings seen ``n`` times in training."""
    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n in _subtrees(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in subtree_roots(codes, n, DEPTH)], ["key", "zero", "one", "w"])

    tree = F.shiftright("code", 8).bitwiseAND(0xffff)
    ordered = stored(strings.select("code", "n"), "byte-strings").repartition(tree).sortWithinPartitions(tree)
    sums = ordered.mapInArrow(roots, "key long, zero double, one double, w double").groupBy("key").agg(
        F.sum("zero").alias("zero"), F.sum("one").alias("one"), F.sum("w").alias("w")).toArrow()
    above = strings.sparkSession.sparkContext.broadcast(top(*(sums[c].to_numpy() for c in ("key", "zero", "one", "w"))))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n in _subtrees(batches):
            cost = log10_probabilities(codes, n, DEPTH, above.value)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n), pa.array(cost)], ["code", "n", "cost"])

    return stored(ordered.mapInArrow(price, "code long, n long, cost double"), "priced-strings")


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every row's whole text under both models.

    Learns from the rows for which ``held_out``, a condition on ``key``, is not
    true.  Columns: ``key``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (word frequencies with 0.1 added to each count) and ``score`` (context
    tree over all bytes, white space and end included).  A-Z are lower-cased.
    Null and empty texts consist of their end; rows without a key are learnt
    from.  Without training rows the tree gives each of 256 bytes the same
    probability.  Repeated rows count each; other columns are ignored.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    out = F.coalesce(held_out, F.lit(False))
    texts = docs.select(F.col(key).alias("k"), out.alias("h"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    training = texts.where("not h")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for value in batch.column(0):
                found.update(value.as_py().encode().lower().split())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())],
                ["word", "n"])

    words = stored(training.select("t").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("c")), "words")
    ends = training.count()
    sums = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    total, different = sums.n + ends, sums.v + (ends > 0)
    scale = math.log10(total + 0.1 * (different + 1))
    frequent = {r.word.encode(): r.c for r in words.orderBy(F.desc("c"), "word").limit(FREQUENT).collect()}
    others = byte_strings(texts.where("h")).select("code", F.lit(0).cast("long").alias("n"))
    strings = price_strings(byte_strings(training).union(others).groupBy("code").agg(F.sum("n").alias("n")))
    common = strings.orderBy(F.desc("n"), "code").limit(FREQUENT_STRINGS).select("code", "cost").orderBy("code").toArrow()
    sent = spark.sparkContext.broadcast((common["code"].to_numpy(), common["cost"].to_numpy(),
                                         {w: math.log10(c + 0.1) for w, c in frequent.items()}))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        priced, costs, logs = sent.value
        rare_type = pa.list_(pa.string())
        for batch in batches:
            lowered = [v.as_py().encode().lower() for v in batch.column(2)]
            scores: list[float] = []
            unpriced: list = []
            for data, starts in _parts(lowered):
                codes, scored = _codes(data, starts)
                at = np.minimum(np.searchsorted(priced, codes), len(priced) - 1)
                found = priced[at] == codes
                first = np.array(starts) - DEPTH
                scores += np.add.reduceat(np.where(found & scored, costs[at], 0), first).tolist()
                missing = scored & ~found
                unpriced += [codes[a:b][missing[a:b]] for a, b in zip(first, [*first[1:], len(codes)])]
            tokens, known, base, rare = [], [], [], []
            for value in lowered:
                own = value.split()
                found = [logs[w] for w in own if w in logs]
                tokens.append(len(own) + 1)
                known.append(len(found))
                base.append(math.fsum(found))
                rare.append([w.decode() for w in own if w not in logs] if len(found) < len(own) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(scores, pa.float64()), pa.array(rare, rare_type),
                 pa.array(unpriced, pa.list_(pa.int64()))],
                ["k", "h", "tokens", "known", "base", "score", "rare", "codes"])

    scored = stored(texts.mapInArrow(
        score, f"k {kind}, h boolean, tokens long, known long, base double, score double, rare array<string>, "
               "codes array<long>"
    ).withColumn("row", F.monotonically_increasing_id()), "scored")
    looked_up = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row").agg(
        F.count("c").alias("more"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.1)).alias("rest"))
    joined = scored.select("row", F.explode("codes").alias("code")).groupBy("row", "code").agg(F.count("*").alias("times")).join(
        strings, "code").groupBy("row").agg(F.sum(F.col("times") * F.col("cost")).alias("cost"))
    end = math.log10(ends + 0.1)
    zero = F.lit(0)
    return scored.drop("rare", "codes").join(looked_up, "row", "left").join(joined, "row", "left").select(
        F.col("k").alias(key), F.col("h").alias("held_out"), F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("more", zero) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", zero) + end - F.col("tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("cost", zero)).alias("score"))
