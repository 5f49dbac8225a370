"""Approximate nearest neighbours by inner product with multiprobe p-stable hashing.

A vector gets one more component that makes all vectors equally long, so the
largest inner product is the smallest distance.  Each table cuts random
projections into steps of equal width.  A query visits its own bucket and then
buckets a few steps away, in the order of their estimated chance of holding a
neighbour: the sum of squared distances to the borders it would cross.

The queries go to the tasks in blocks of fixed size with their probes.  Each
task hashes its own vectors, merges the candidates of all tables and ranks
them by exact inner products, so a bucket of any size stays spread over the
tasks and only the best few per query and task are shuffled.

How many buckets to visit depends on the data: a sample of the queries is also
compared with all vectors, and the number grows until they find nearly all of
their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amrflow.llm.stored import stored
from amrflow.session import fresh_dir

BUCKETS = 800_000  # of each table that a block of queries visits at most
ROWS = 16_384  # vectors hashed together in a task
SAMPLE = 200  # queries whose recall decides how many buckets to visit


class Tables:
    """Hash tables over vectors of ``size`` components, drawn from ``seed``."""

    def __init__(self, size: int, tables: int, projections: int, width: float, seed: int):
        import numpy as np

        draw = np.random.default_rng(seed)
        self.shape, self.width = (tables, projections), width
        self.directions = draw.standard_normal((size, tables * projections))
        self.offsets = draw.uniform(0, width, tables * projections)
        self.mix = draw.integers(1, 1 << 40, projections) | 1
        self.moves = np.array(list(product((0, -1, 1), repeat=projections)))  # to all adjacent buckets, and none

    def steps(self, x):
        """Projections of the rows of ``x`` in units of the width, by table."""
        return ((x @ self.directions + self.offsets) / self.width).reshape(len(x), *self.shape)

    def codes(self, steps):
        import numpy as np

        return (np.floor(steps).astype(np.int64) * self.mix).sum(axis=-1)

    def probes(self, x, n: int):
        """For each row and table the codes of the ``n`` likeliest buckets, likeliest first.

        The cost of a move is the sum of squared distances to the borders that it crosses.
        """
        import numpy as np

        steps = self.steps(x)
        home, part = self.codes(steps), steps - np.floor(steps)
        down, up = (self.moves < 0).T.astype(float), (self.moves > 0).T.astype(float)
        change, n = self.moves @ self.mix, min(n, len(self.moves))
        out = []
        for i in range(len(x)):
            costs = part[i] ** 2 @ down + (1 - part[i]) ** 2 @ up
            chosen = np.argpartition(costs, n - 1, axis=1)[:, :n]
            chosen = np.take_along_axis(chosen, np.argsort(np.take_along_axis(costs, chosen, 1), axis=1, kind="stable"), 1)
            out.append(home[i][:, None] + change[chosen])
        return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 8, projections: int = 8,
            width: float = 2.0, probes: int = 100, recall: float = 0.97, seed: int = 7, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the nearest rows found for each query.

    Queries are the rows for which ``is_query`` holds; candidates are all rows
    but the query's own.  ``score`` is the inner product in double precision;
    ties go to the smaller key.  Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without a key or of another
    length than most; of rows that repeat a key the best counts.  An empty
    table gives no rows.  ``width`` is in units of the longest vector.

    Each query visits ``probes`` buckets of each table, or as many more as
    ``SAMPLE`` of the queries need to find a share ``recall`` of their true
    neighbours.  Queries that find fewer than ``k`` rows are compared with all,
    so they get every candidate if there are no more.
    """
    spark = vectors.sparkSession
    v = F.col(vector).cast("array<double>")
    sound = F.col(key).isNotNull() & F.coalesce(F.forall(v, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))
    rows = vectors.where(sound).select(F.col(key).alias("k"), v.alias("v"), is_query.alias("q")).where(
        F.exists("v", lambda c: c != 0))
    norm = F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c)
    common = rows.groupBy(F.size("v").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(norm).alias("square")).orderBy(F.desc("n"), "size").first()
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"query_id {kind}, k {kind}, score double"
    if common is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {key} {kind}, score double")
    size, square = common["size"], common["square"]
    rows = rows.where(F.size("v") == size)

    def search(block: list, probes: int | None, out: str) -> None:
        """Add the best rows for each query of ``block`` to ``out``; without ``probes`` all rows are compared."""
        import numpy as np

        index = Tables(size + 1, tables, projections, width * square ** 0.5, seed)
        asked = np.array([r.v for r in block])
        wanted = [None] * len(block) if probes is None else index.probes(np.hstack([asked, np.zeros((len(asked), 1))]), probes)
        sent = spark.sparkContext.broadcast(([r.k for r in block], asked, wanted))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, queries, wanted = sent.value
            best = [[] for _ in ids]
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    keys = np.array(part.column(0).to_pylist())
                    x = part.column(1).flatten().to_numpy().reshape(-1, size)
                    missing = np.sqrt(np.maximum(square - (x * x).sum(axis=1), 0))
                    codes = index.codes(index.steps(np.hstack([x, missing[:, None]])))
                    order = np.argsort(codes, axis=0, kind="stable")
                    held = np.take_along_axis(codes, order, axis=0)
                    for i, by_table in enumerate(wanted):
                        chosen = np.full(len(x), by_table is None)
                        for t, probe in enumerate(() if by_table is None else by_table):
                            low, high = np.searchsorted(held[:, t], probe), np.searchsorted(held[:, t], probe, "right")
                            edge = np.zeros(len(x) + 1, np.int32)
                            np.add.at(edge, low, 1)
                            np.subtract.at(edge, high, 1)
                            chosen[order[np.cumsum(edge[:-1]) > 0, t]] = True
                        found = np.flatnonzero(chosen)
                        found = found[keys[found] != ids[i]]
                        rough = x[found] @ queries[i]
                        if len(found) > 2 * k:  # equal vectors must score equally, so only clear losers go
                            bar = np.partition(rough, -2 * k)[-2 * k]
                            found = found[rough >= bar - 1e-9 * max(square, abs(bar))]
                        score = (x[found] * queries[i]).sum(axis=1)
                        first = np.lexsort((keys[found], -score))[:2 * k]
                        best[i] = sorted({*best[i], *zip((-score[first]).tolist(), keys[found][first].tolist())})[:2 * k]
            flat = [(ids[i], key_, -s) for i, own in enumerate(best) for s, key_ in own]
            for at in range(0, len(flat), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*flat[at:at + 100_000])],
                                                 ["query_id", "k", "score"])

        rows.select("k", "v").mapInArrow(run, schema).write.mode("append").parquet(out)
        sent.unpersist()

    def found(queries: DataFrame, probes: int | None, name: str) -> DataFrame:
        out, block, asked = fresh_dir(spark, name), [], 0
        for row in queries.toLocalIterator():
            block.append(row)
            asked += 1
            if len(block) == max(BUCKETS // (probes or 100), 1):
                search(block, probes, out)
                block = []
        if block:
            search(block, probes, out)
        return spark.read.schema(schema).parquet(out) if asked else spark.createDataFrame([], schema)

    def best(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "k")
        return rows.groupBy("query_id", "k").agg(F.max("score").alias("score")).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k)

    queries = stored(rows.where("q").select("k", "v").dropDuplicates(["k"]), "queries")
    sample = stored(queries.orderBy(F.xxhash64("k"), "k").limit(SAMPLE), "sampled-queries")
    true = best(found(sample, None, "true-neighbours")).select("query_id", "k").collect()
    while probes < 3 ** projections:
        held = {(r.query_id, r.k) for r in best(found(sample, probes, "sampled-neighbours")).select("query_id", "k").collect()}
        if len(held.intersection(map(tuple, true))) >= recall * len(true):
            break
        probes *= 2

    near = found(queries, probes, "neighbours")
    served = near.groupBy("query_id").agg(F.count_distinct("k").alias("n")).where(F.col("n") >= k)
    short = queries.join(served, queries.k == served.query_id, "left_anti")
    return best(near.union(found(short, None, "all-neighbours"))).select("query_id", "rank", F.col("k").alias(key), "score")
