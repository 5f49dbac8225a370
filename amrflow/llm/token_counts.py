"""Number of tokens per document, counted without producing token ids.

Byte-pair merging keeps the symbols of a piece in a linked list and the
adjacent pairs in a heap.  The pair of lowest rank is popped and merged until
none is left; the token count is the number of bytes minus the merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrflow.llm import bpe

_WHOLE = -(1 << 60)  # a chunk that starts with white space: its text is counted whole


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after all merges of ``ranks`` are applied, lowest rank first, then leftmost."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapify(heap)
    left = n

    def offer(i: int, j: int) -> None:
        pair = (symbols[i], symbols[j])
        if pair in ranks:
            heappush(heap, (ranks[pair], i, pair))

    while heap:
        _, i, (a, b) = heappop(heap)
        j = after[i]
        if symbols[i] != a or j >= n or symbols[j] != b:
            continue  # one of the two was merged meanwhile
        symbols[i], symbols[j] = a + b, ""
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
            offer(i, after[i])
        if before[i] >= 0:
            offer(before[i], i)
        left -= 1
    return left


class TokenCounter:
    """Counts the tokens of texts as the vocabulary file's encoder gives them, special strings included."""

    def __init__(self, path: str):
        import regex

        spec = bpe.load(path)
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.sign = bpe.byte_alphabet()
        self.find = regex.compile(bpe.PIECES).findall
        special = sorted(bpe.added_tokens(spec), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = bpe.Remembering(self._piece)
        self.chunks = bpe.Remembering(self._chunk)

    def _piece(self, piece: str) -> int:
        return count_merged([self.sign[b] for b in piece.encode()], self.ranks)

    def _whole(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, self.find(text)))

    def _chunk(self, chunk: str) -> int:
        return _WHOLE if not chunk or chunk[0] in bpe.WHITE_SPACE else self._whole(" " + chunk)

    def _plain(self, text: str) -> int:
        first, *rest = text.split(" ")
        n = sum(map(self.chunks.__getitem__, rest))
        return self._whole(text) if n < 0 else n + self._whole(first)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return sum(map(self._plain, parts)) + len(parts) - 1
        return self._plain(text)

    def trim(self) -> None:
        self.pieces.trim()
        self.chunks.trim()


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can
    open.  Null and empty texts count 0 bytes and 0 tokens; repeated rows are
    counted each; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer)
        for batch in batches:
            tokens = [counter.count(t.as_py()) for t in batch.column(2)]
            counter.trim()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], ["k", "b", "n"])

    counted = docs.select(
        F.col(key).alias("k"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("b"),
        F.col(text).alias("t"),
    ).mapInArrow(run, f"k {kind}, b long, n long")
    return counted.select(F.col("k").alias(key), F.col("b").alias("n_bytes"), F.col("n").alias("n_tokens"),
                          (F.col("n") > limit).alias("over_limit"))
