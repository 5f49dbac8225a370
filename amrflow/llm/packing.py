"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence give whole sequences first; what remains of
each is packed by minimum bin slack: a bitset of reachable sums, grown one
remaining length at a time, finds the pieces that fill a window closest to its
capacity, and walking back through the grown bitsets names them.  Every task
packs its own documents from a bounded pool, so nothing is shuffled and memory
does not depend on the input.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amrflow.llm import bpe

POOL = 1024  # pieces that wait for a window, per task
ROWS = 1000  # pieces per output batch


class TokenIds:
    """Token ids of texts as packed little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        import tiktoken

        spec = bpe.load(path)
        byte = {sign: b for b, sign in enumerate(bpe.byte_alphabet())}
        special = bpe.added_tokens(spec)
        # ids of merged symbols follow the merge order, so they serve as ranks
        ranks = {bytes(map(byte.__getitem__, token)): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoder = tiktoken.Encoding("vocabulary", pat_str=bpe.PIECES, mergeable_ranks=ranks,
                                         special_tokens=special)

    def encode(self, text: str | None) -> bytes:
        return self.encoder.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()


def fill(lengths: list[int], capacity: int) -> list[int]:
    """Positions, last first, in the ascending ``lengths`` whose sum comes closest to ``capacity`` from below.

    The largest length is always taken; the others are offered from long to
    short until the capacity is met exactly.
    """
    room = capacity - lengths[-1]
    mask, reach, grown, offered = (1 << (room + 1)) - 1, 1, [], []
    for i in range(len(lengths) - 2, -1, -1):
        if reach >> room:
            break
        if lengths[i] <= room:
            grown.append(reach)
            offered.append(i)
            reach |= reach << lengths[i] & mask
    best, chosen = reach.bit_length() - 1, [len(lengths) - 1]
    for i, earlier in zip(reversed(offered), reversed(grown)):
        if not earlier >> best & 1:
            best -= lengths[i]
            chosen.append(i)
    return sorted(chosen, reverse=True)


class Packer:
    """Takes pieces ``(length, order, document, start, ids, document length)`` and gives filled sequences."""

    def __init__(self, capacity: int):
        self.capacity, self.pool, self.order = capacity, [], 0

    def add(self, doc, start: int, ids: bytes, total: int) -> None:
        insort(self.pool, (len(ids) // 4, self.order, doc, start, ids, total), key=lambda p: p[:2])
        self.order += 1

    def window(self) -> list[tuple]:
        """The next sequence; a gap is closed by cutting a piece that is longer than it."""
        taken = [self.pool.pop(i) for i in fill([p[0] for p in self.pool], self.capacity)]
        gap = self.capacity - sum(p[0] for p in taken)
        if gap and self.pool:
            _, _, doc, start, ids, total = self.pool.pop()
            taken.append((gap, 0, doc, start, ids[:4 * gap], total))
            self.add(doc, start + gap, ids[4 * gap:], total)
        return taken


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``capacity`` tokens.

    Columns: ``key``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``
    (with the closing ``end_id``), ``sequence_id`` and ``offset``.  Every
    sequence but the last of each task is full.  Null and empty texts are a
    lone ``end_id``; repeated rows are packed each; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["k", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TokenIds(tokenizer), Packer(capacity)
        sequence, end = TaskContext.get().partitionId() << 32, end_id.to_bytes(4, "little")
        out: list[tuple] = []
        key_type = None

        def put(pieces: list[tuple]) -> None:
            nonlocal sequence
            at = 0
            for length, _, doc, start, ids, total in pieces:
                out.append((doc, start, length, ids, total, sequence, at))
                at += length
            sequence += 1

        def flush() -> pa.RecordBatch:
            kinds = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
            out.clear()
            return batch

        for batch in batches:
            key_type = batch.column(0).type
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(value.as_py()) + end
                total = len(ids) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    put([(capacity, 0, doc, start, ids[4 * start:4 * (start + capacity)], total)])
                if whole < total:
                    packer.add(doc, whole, ids[4 * whole:], total)
                while len(packer.pool) >= POOL:
                    put(packer.window())
                if len(out) >= ROWS:
                    yield flush()
        while packer.pool:
            put(packer.window())
        if out:
            yield flush()

    pieces = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(
        run, f"k {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("k", key)
