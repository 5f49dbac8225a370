"""Completion of a row set against a small, bounded dimension.

Some outputs are, by definition, the full product of a row set with a small
dimension (every sample by every gene, every drug by every split).  Instead
of a cartesian join, the dimension gets a dense index ``0..n-1`` and each row
explodes the index range and equi-joins the dimension on it; the dimension is
broadcast when its size is under the broadcast threshold.  ``max_dim`` guards
against a dimension that is not small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complete(rows: DataFrame, dim: DataFrame, order_by: list[str], max_dim: int = 1_000_000) -> DataFrame:
    """Every row of ``rows`` paired with every row of ``dim``."""
    n = dim.count()
    if n > max_dim:
        raise ValueError(f"dimension has {n} rows, more than the {max_dim} allowed for completion")
    # The dimension is bounded by max_dim, so a single ordered window over it is cheap.
    indexed = dim.withColumn("_dim_i", F.row_number().over(Window.orderBy(*order_by)) - 1)
    if n == 0:
        index_range = F.array().cast("array<int>")
    else:
        index_range = F.sequence(F.lit(0), F.lit(n - 1))
    exploded = rows.withColumn("_dim_i", F.explode(index_range))
    return exploded.join(indexed, "_dim_i").drop("_dim_i")
