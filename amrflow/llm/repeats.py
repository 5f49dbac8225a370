"""Removal of long strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts elsewhere is
removed.  Strings are named by prefix doubling: a name of twice the length is
mixed from two names, and Spark sorts the names together with their positions.
Sorting every position of a corpus would move many times its size, so growing
strings are sorted in turn, and positions whose name is unique drop out at each:

1. anchors, short strings chosen by content, one for each run of neighbouring
   windows (a window is a string of ``length`` bytes);
2. all bytes that the windows of a run cover, which settles most repeats;
3. what eight neighbouring windows have in common, for runs still open;
4. single windows, where that is repeated.

Between the steps a bitmap of fixed size tells the tasks which positions are
open.  It may let through some that are not, which costs work but no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrflow.llm.stored import stored
from amrflow.llm.windows import BLOCK, SLICE, WindowNames, has, marked


def _slices(data: bytes, length: int) -> Iterator[tuple[int, object]]:
    """Overlapping parts of a long text that hold each of its windows once."""
    import numpy as np

    text = np.frombuffer(data, np.uint8)
    for at in range(0, len(text) - length + 1, SLICE):
        yield at, text[at:at + SLICE + length - 1]


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) for every row of ``docs``.

    Texts are taken as UTF-8 bytes, so ``kept`` may end inside a character.
    Strings never cross documents and are judged on the input.  Null and empty
    texts have 0 bytes; repeated rows count as copies of each other, also when
    they lack a key; other columns are ignored.  ``docs`` is read several times
    and must give its rows in the same order, as a table that was read does.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("k"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("t"))

    long_enough = rows.where(F.octet_length("t") >= length).select("row", "t")

    def scan(give, schema: str) -> DataFrame:
        """Columns that ``give(row, offset, *runs)`` makes of each part of each text."""
        names_of = [c.split(" ")[0] for c in schema.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import numpy as np

            names = WindowNames(length)
            for batch in batches:
                out, held = [], 0
                for row, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    for at, part in _slices(value.as_py(), length):
                        columns = give(row, at, *names.runs(part))
                        held += len(columns[0])
                        out.append(columns)
                    if held > 500_000:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names_of)
                        out, held = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names_of)

        return long_enough.mapInArrow(run, schema)

    def all_runs(row, at, first, last, anchor, gram, whole, names, core):
        import numpy as np

        return np.full(len(first), row), first + at, last + at, gram.view(np.int64), whole.view(np.int64)

    by_gram, by_whole = Window.partitionBy("gram"), Window.partitionBy("gram", "whole")
    runs = scan(all_runs, "row long, first long, last long, gram long, whole long").select(
        "row", "first", "last", F.min("whole").over(by_gram).alias("low"), F.max("whole").over(by_gram).alias("high"),
        F.count(F.lit(1)).over(by_whole).alias("n"),
        (F.min(F.struct("row", "first")).over(by_whole) == F.struct("row", "first")).alias("leads"))
    runs = stored(runs.where("n > 1 or low <> high").select(
        "row", "first", "last", (F.col("n") > 1).alias("settled"),
        (F.expr("low <> high") & F.col("leads")).alias("open")), "runs")

    context = docs.sparkSession.sparkContext
    open_runs = context.broadcast(marked(runs.where("open").select("row", F.col("first").alias("place"))))

    def open_windows(row, at, first, last, anchor):
        """Starts of the windows of open runs, and the last start of the block that each is in."""
        import numpy as np

        kept = has(open_runs.value, row, first + at)
        sizes = (last - first + 1)[kept]
        starts = np.arange(sizes.sum()) + np.repeat(first[kept] - np.cumsum(sizes) + sizes, sizes)
        anchors = np.repeat(anchor[kept], sizes)
        return starts, anchors - (anchors - starts) // BLOCK * BLOCK

    def blocks(row, at, first, last, anchor, gram, whole, names, core):
        import numpy as np

        found = np.unique(open_windows(row, at, first, last, anchor)[1])
        return core[found].view(np.int64), np.full(len(found), row), found + at

    def windows(row, at, first, last, anchor, gram, whole, names, core):
        import numpy as np

        starts, block = open_windows(row, at, first, last, anchor)
        found = starts[has(open_blocks.value, row, block + at)]
        return names[found].view(np.int64), np.full(len(found), row), found + at

    def repeated(give) -> DataFrame:
        named = scan(give, "name long, row long, place long")
        return named.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("name"))).where("n > 1").select("row", "place")

    open_blocks = context.broadcast(marked(repeated(blocks)))
    settled = runs.where("settled").select("row", "first", "last")
    found = repeated(windows).select("row", "place", "place")
    spans = settled.union(found).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                data, kept, end, n = value.as_py(), [], 0, 0
                for span in spans or []:
                    if span["first"] > end or not n:
                        kept.append(data[end:span["first"]])
                        n += 1
                    end = max(end, span["last"] + length)
                kept = b"".join([*kept, data[end:]])
                out.append((len(data), len(data) - len(kept), n, kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))],
                                             ["k", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans, "row", "left").select("k", "t", "spans").mapInArrow(
        cut, f"k {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("k", key)
