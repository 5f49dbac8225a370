"""Distributed row numbering without a single-partition window.

``row_number().over(Window.orderBy(...))`` without ``partitionBy`` moves all
rows into one task, and a window partitioned by a hot group (a drug with a
third of all samples) does the same for that group.  ``position_within``
instead range-partitions on (group, order) keys, numbers rows locally inside
each sorted partition, and adds the count of the same group's rows in
earlier partitions, taken from a small per-partition count table.

The sorted, locally numbered table is checkpointed to the shared checkpoint
folder: range boundaries come from sampling, so freezing them makes the
numbering identical on every later read, including after lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrflow.session import ensure_checkpoint_dir

# Count tables up to this many rows are broadcast to the numbered rows.
BROADCAST_ROWS = 1_000_000


def position_within(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "pos",
                    num_partitions: int | None = None, range_col: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group.

    ``order_cols`` must make a total order inside each group (add a unique
    key as the last column), otherwise ties are numbered arbitrarily.
    ``range_col`` numbers ascending ranges of the keys, each small enough for
    one task; rows that are partitioned by it already are not shuffled again.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in [*group_cols, *order_cols]]
    if range_col:
        local = F.row_number().over(Window.partitionBy(range_col).orderBy(*keys))
        numbered = df.withColumn("_pid", F.col(range_col)).withColumn("_local", local).checkpoint(eager=True)
    else:
        numbered = (
            df.repartitionByRange(n, *keys)
            .sortWithinPartitions(*keys)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
        numbered = numbered.withColumn(
            "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
        )
    stats = numbered.groupBy("_pid", *group_cols).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    if stats.count() <= BROADCAST_ROWS:
        stats = F.broadcast(stats)
    joined = numbered.join(stats, ["_pid", *group_cols])
    return joined.withColumn(
        name, (F.col("_local") - F.col("_first") + F.col("_before")).cast("bigint")
    ).drop("_pid", "_mid", "_local", "_first", "_cnt", "_before")
