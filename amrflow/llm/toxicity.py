"""Toxicity of documents by class-conditional Kneser-Ney models.

One character model learns the words of toxic documents, one those of ordinary
documents.  Their longest contexts have counts of their own; shorter contexts
share Kneser-Ney continuation counts, so an expression that neither class has
shown much of costs both the same, while a new ending on a toxic stem still
tells.  Each word's two log-likelihoods are divided by its length and compared.
A document is judged by its most telling word: one abusive word is enough, and
a mean with the ordinary words around it would hide it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrflow.llm.bpe import Remembering

ORDER = 5  # characters per n-gram, word boundaries included
DISCOUNT = 0.75
SAMPLE = 2000  # labelled documents per class and purpose

find_words = re.compile(r"[^\W\d_]+").findall


def grams(word: str) -> Iterator[str]:
    """The n-grams that predict each character of ``word`` and its end."""
    marked = f"^{word}$"
    return (marked[max(0, i + 1 - ORDER):i + 1] for i in range(1, len(marked)))


class ClassModels:
    """Log-likelihood ratios of words under the toxic and the ordinary model."""

    def __init__(self, counts: dict[int, dict[str, int]]):
        self.counts = counts
        self.totals = {c: Counter() for c in counts}
        self.kinds = {c: Counter() for c in counts}
        for c, own in counts.items():
            for gram, n in own.items():
                self.totals[c][gram[:-1]] += n
                self.kinds[c][gram[:-1]] += 1
        self.before, level = Counter(), {g for own in counts.values() for g in own}
        seen = set(level)
        while level:  # in how many contexts each shorter n-gram ends longer ones, whatever the class
            for gram in level:
                if len(gram) > 1:
                    self.before[gram[1:]] += 1
            level = {g[1:] for g in level if len(g) > 1} - seen
            seen |= level
        self.before_total, self.before_kinds = Counter(), Counter()
        for gram, n in self.before.items():
            self.before_total[gram[:-1]] += n
            self.before_kinds[gram[:-1]] += 1
        self.ratio = Remembering(self._ratio)
        self.word = Remembering(self._word)

    def _shared(self, gram: str) -> float:
        if not gram:
            return 1 / 0x110000
        total, lower = self.before_total.get(gram[:-1], 0), self._shared(gram[1:])
        if not total:
            return lower
        kept = max(self.before.get(gram, 0) - DISCOUNT, 0)
        return (kept + DISCOUNT * self.before_kinds[gram[:-1]] * lower) / total

    def probability(self, label: int, gram: str) -> float:
        """Of the last character of ``gram`` after the others."""
        total, lower = self.totals[label].get(gram[:-1], 0), self._shared(gram[1:])
        if not total:
            return lower
        kept = max(self.counts[label].get(gram, 0) - DISCOUNT, 0)
        return (kept + DISCOUNT * self.kinds[label][gram[:-1]] * lower) / total

    def _ratio(self, gram: str) -> float:
        return math.log(self.probability(1, gram) / self.probability(0, gram))

    def _word(self, word: str) -> float:
        return sum(map(self.ratio.__getitem__, grams(word))) / (len(word) + 1)

    def evidence(self, text: str | None) -> float:
        """Log-likelihood ratio per character of the most telling word; 0 without words."""
        return max(map(self.word.__getitem__, find_words((text or "").lower())), default=0.0)


def _sample(labels: DataFrame, key: str, label: str, where: Column) -> DataFrame:
    """At most SAMPLE keys of each class, the same ones on every run; any toxic mark makes a key toxic."""
    marked = labels.where(where & F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(
        F.col(key).alias("k")).agg(F.max(label).alias("y"))
    return marked.where("y = 0").orderBy(F.xxhash64("k"), "k").limit(SAMPLE).union(
        marked.where("y = 1").orderBy(F.xxhash64("k"), "k").limit(SAMPLE))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, threshold: float = 0.7,
                   key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) added or replaced.

    Learns from up to ``2 * SAMPLE`` labelled documents of each class, half of
    them for the counts and half to place the score between the two classes,
    and from none for which ``held_out``, a condition on ``key``, is true.
    Null, empty and wordless texts have no evidence and score as ordinary.
    Without labelled documents of both classes every score is 0.  Rows without
    a key are scored but never learnt from; other columns are kept.
    """
    spark = docs.sparkSession
    usable = ~held_out if held_out is not None else F.lit(True)
    half = F.pmod(F.xxhash64(F.col(key), F.lit("half")), F.lit(2))
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("t"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for value, y in zip(batch.column(0), batch.column(1).to_pylist()):
                for word, n in Counter(find_words((value.as_py() or "").lower())).items():
                    for gram in grams(word):
                        found[y][gram] += n
            rows = [(g, y, n) for y, own in found.items() for g, n in own.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["gram", "y", "n"])

    # the samples have a fixed bound, so they can be sent to every task
    learnt = texts.join(F.broadcast(_sample(labels, key, label, usable & (half == 0))), "k").select("t", "y")
    counts: dict[int, dict[str, int]] = {0: {}, 1: {}}
    for row in learnt.mapInArrow(count, "gram string, y long, n long").groupBy("gram", "y").agg(
            F.sum("n").alias("n")).toLocalIterator():
        counts[row.y][row.gram] = row.n
    models = spark.sparkContext.broadcast(counts)

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = ClassModels(models.value)
        for batch in batches:
            yield batch.map(model.evidence)
            model.word.trim()
            model.ratio.trim()

    placed = texts.join(F.broadcast(_sample(labels, key, label, usable & (half == 1))), "k").select(
        "y", evidence(F.coalesce("t", F.lit(""))).alias("e"))
    middle = {r.y: r.e for r in placed.groupBy("y").agg(F.median("e").alias("e")).collect()}
    score = F.lit(0.0)
    if len(middle) == 2 and middle[1] > middle[0] and all(counts.values()):
        # ordinary and toxic medians lie at odds of 1 : 55 and 55 : 1
        centre, spread = (middle[0] + middle[1]) / 2, (middle[1] - middle[0]) / 2
        found = evidence(F.coalesce(text, F.lit("")))
        score = 1 / (1 + F.exp(-4 * (found - centre) / spread))
    return docs.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
