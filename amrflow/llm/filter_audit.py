"""What each quality filter removes, in every order in which the filters can run.

Documents are counted by part and by the set of filters that they fail, a bit
mask.  A recursive query extends every sequence of filters by each unused one
and tells for each mask what that step does to it; the counts then give the
figures of every step, however many documents there are.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrflow.llm.stored import stored

SPACE = r"[\x20\x09-\x0D]+"

# Each level appends one unused filter to every sequence and carries the bits applied before it.
SEQUENCES = """
WITH RECURSIVE sequences(mask, sequence, step, letter, bit, applied) AS (
    SELECT id, '', 0, '', 0L, 0L FROM range({masks})
    UNION ALL
    SELECT mask, concat(sequence, next.letter), step + 1, next.letter, next.bit, applied | bit
    FROM (SELECT *, explode(filter({filters}, f -> (applied | bit) & f.bit = 0)) AS next FROM sequences)
)
SELECT mask, sequence, step, letter,
       mask & (applied | bit) = 0 AS kept,
       mask & bit <> 0 AND mask & applied = 0 AS removed,
       mask & bit <> 0 AND mask & applied <> 0 AS redundant,
       mask = bit AS only_here
FROM sequences WHERE step > 0
"""


def quality_filters(text: Column) -> dict[str, Column]:
    """Failure conditions by letter: few words, repetitive, shouting, markup signs."""
    words = F.array_remove(F.split(text, SPACE), "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": n < 50, "B": 100 * distinct < 65 * n, "C": 100 * capitals > 5 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents by source and failed filters (bit 0 is filter A).

    The last filter, E, fails documents whose text a smaller ``doc_id`` has
    too; one without an id counts as the largest.  Null texts are empty, null
    sources are the empty string.  Of repeated labels the highest counts.
    """
    text = F.coalesce("text", F.lit(""))
    failed = quality_filters(text)
    mask = sum((condition.cast("long") * (1 << i) for i, condition in enumerate(failed.values())), F.lit(0).cast("long"))
    rows = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"),
                              F.unhex(F.sha2(text, 256)).alias("digest")), "filtered-documents")
    first = rows.groupBy(F.col("digest").alias("first_digest")).agg(F.min("doc_id").alias("first_id"))
    # Joined on text and id together, so that no common text gathers in one task.
    same = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    repeats = F.when(F.col("first_digest").isNull(), 1 << len(failed)).otherwise(0)
    marked = rows.join(first, same, "left").select("doc_id", "part", (F.col("mask") + repeats).alias("mask"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    return marked.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])


def audit_filters(cells: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """Figures of every step of every order of the filters, for each part.

    ``cells`` counts documents by ``part`` and ``mask``, the bits of the
    filters they fail in the order of ``letters``.  A step's ``shapley`` is
    what its filter removes, summed over all orders.
    """
    n = len(letters)
    filters = ", ".join(f"named_struct('letter', '{letter}', 'bit', {1 << i}L)" for i, letter in enumerate(letters))
    steps = stored(cells.sparkSession.sql(SEQUENCES.format(masks=1 << n, filters=f"array({filters})")), "filter-sequences")

    def total(count: str, condition: str) -> Column:
        return F.sum(F.when(F.col(condition), F.col(count)).otherwise(0))

    figures = cells.join(F.broadcast(steps), "mask").groupBy("part", "sequence", "step", "letter").agg(
        total("n", "kept").alias("kept"), total("n", "removed").alias("removed"), total("n", "redundant").alias("redundant"),
        total("n", "only_here").alias("unique_fails"), total("good", "removed").alias("good_lost"),
        total("toxic", "removed").alias("toxic_lost"))
    orders_with = F.element_at(F.array(*[F.lit(factorial(n - i)) for i in range(1, n + 1)]), F.col("step"))
    figures = stored(figures.withColumn("in_all", F.col("removed") * orders_with), "filter-figures")
    shapley = figures.groupBy("part", "letter").agg(F.sum("in_all").alias("shapley"))
    orders = steps.where((F.col("step") == n) & (F.col("mask") == 0)).select(
        F.col("sequence").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i")).select(
        "filter_order", F.substring("filter_order", F.lit(1), F.col("i")).alias("sequence"))
    return figures.join(F.broadcast(orders), "sequence").join(shapley, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
