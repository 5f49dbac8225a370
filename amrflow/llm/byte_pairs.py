"""Token ids of texts from a ranked vocabulary, and the texts back from the ids.

The encoder's split pattern cuts a text into words, and byte-pair merging
treats each word alone.  Spark's higher-order functions fold the merges over
the letters (bytes) of distinct words: the words that the corpus repeats most
are folded once and handed to every task, all others once for each document
that holds them.  No document is shuffled.
"""

from __future__ import annotations

import base64
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amrflow.llm import bpe
from amrflow.llm.token_counts import count_merged

FREQUENT = 1 << 19  # words handed to every task; the most frequent of the corpus
LONGEST = 100  # longer words (in bytes) are merged with a heap, as folding takes time with the square of the length
PLACES = 128  # more than the letters of a word that is folded
NO_PAIR = 1 << 23  # above every rank
BUCKETS = 1 << 16
COUNTED = 500_000  # distinct words that a task counts before it passes them on


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, which are also their ids, from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def rank_map(spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """The ranks as one constant: an array of small maps, found by checksum.

    Spark looks a key up in a map by comparing it with one key after another,
    so a single map of all ranks would be slow.  Bytes are written as the
    characters of the same number.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for piece, rank in ranks.items():
        letters = piece.decode("latin-1")
        buckets[crc32(letters.encode()) % BUCKETS][letters] = rank
    row = spark.createDataFrame([(json.dumps(buckets),)], "ranks string")
    return row.select(F.from_json("ranks", "array<map<string,int>>")).scalar()


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def fold_merges(word: Column, ranks: Column) -> Column:
    """Token ids of the UTF-8 bytes of ``word``: its adjacent pair of lowest rank is merged until none is left.

    A symbol is one number: the rank of its pair with the next symbol, times
    ``PLACES``, plus the place of its first letter.  So the lowest number is
    the leftmost pair of lowest rank.  ``word`` has at most ``LONGEST`` bytes.
    """

    def rank(piece: Column) -> Column:
        return F.try_element_at(F.get(ranks, F.crc32(piece).bitwiseAND(BUCKETS - 1).cast("int")), piece)

    def fold(letters: Column) -> Column:
        def symbol(start: Column, pair_end: Column) -> Column:
            return F.coalesce(rank(F.substring(letters, start, pair_end - start)), F.lit(NO_PAIR)) * PLACES + start

        def merge(symbols: Column, _: Column) -> Column:
            def start(at: Column) -> Column:
                return F.get(symbols, at).bitwiseAND(PLACES - 1)

            def at_lowest(at: Column) -> Column:
                new, rest = symbol(start(at - 1), start(at + 2)), F.slice(symbols, at + 2, F.lit(PLACES))
                return F.when(at == 1, F.concat(F.array(new), rest)).otherwise(F.concat(
                    F.slice(symbols, F.lit(1), at - 2), F.array(symbol(start(at - 2), start(at + 1)), new), rest))

            return _let(F.array_min(symbols), lambda lowest: F.when(lowest >= NO_PAIR * PLACES, symbols).otherwise(
                _let(F.array_position(symbols, lowest).cast("int"), at_lowest)))

        size = F.length(letters)
        single = F.transform(F.sequence(F.lit(1), size + 1), lambda i: symbol(i, F.when(i < size, i + 2)))  # and the end
        starts = F.transform(F.aggregate(F.sequence(F.lit(1), size), single, merge), lambda s: s.bitwiseAND(PLACES - 1))
        return _let(starts, lambda at: F.transform(F.slice(at, F.lit(1), F.size(at) - 1), lambda start, i: rank(
            F.substring(letters, start, F.get(at, i + 1) - start))))

    return _let(F.decode(word.cast("binary"), "ISO-8859-1"), fold)


def _folded(words: DataFrame, ranks: Column, ids: Callable[[Column], Column]) -> DataFrame:
    """``words`` with the column ``ids(ranks)``; the constant is bound once and never becomes part of a row."""
    return words.withColumn("ranks", ranks).withColumn("ids", _let(F.col("ranks"), ids)).drop("ranks")


class _Words:
    """Cuts texts into the words of the split pattern."""

    def __init__(self):
        import regex

        self.find = regex.compile(bpe.PIECES).findall
        # A space before white space or the end: only then may a cut before a space fall inside a word.
        self.blank_run = re.compile(r" (?:\s|\Z)").search

    def chunks(self, text: str) -> tuple[list[str], list[str]]:
        """Parts of ``text`` that can be cut into words alone: those as they are, then those that follow a space.

        Most texts repeat most of their parts.
        """
        if self.blank_run(text):
            return self.find(text), []
        parts = text.split(" ")
        return parts[:1], parts[1:]


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n``: every distinct word of the one column of ``texts`` with its number of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, spaced = _Words(), Counter(), Counter()

        def counted() -> pa.RecordBatch:
            found, times = [], []
            for before, chunks in (("", counts), (" ", spaced)):
                for chunk, n in chunks.items():
                    if chunk.isalpha():  # letters alone are one word
                        found.append(before + chunk)
                        times.append(n)
                    else:
                        more = words.find(before + chunk)
                        found += more
                        times += [n] * len(more)
                chunks.clear()
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(times, pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                plain, after_space = words.chunks(text.as_py() or "")
                counts.update(plain)
                spaced.update(after_space)
                if len(counts) + len(spaced) > COUNTED:
                    yield counted()
        yield counted()

    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Pairs:
    """Ranks of pairs of byte strings, as the heap asks for them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __contains__(self, pair: tuple[bytes, bytes]) -> bool:
        return pair[0] + pair[1] in self.ranks

    def __getitem__(self, pair: tuple[bytes, bytes]) -> int:
        return self.ranks[pair[0] + pair[1]]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word, merged with a heap."""
    symbols = [word[i:i + 1] for i in range(len(word))]
    count_merged(symbols, _Pairs(ranks))
    return [ranks[s] for s in symbols if s]


class _Encoder:
    """Token ids of texts as far as ``known`` words go; the others are left for Spark to fold.

    An unknown word stands among the ids as a negative number, which counts
    back from -1 through ``unknown``.
    """

    def __init__(self, known: dict[str, bytes], path: str):
        self.known, self.path, self.ranks, self.words = known, path, None, _Words()
        self.unknown: list[str] = []
        self.parts = bpe.Remembering(self._part)
        self.spaced = bpe.Remembering(lambda chunk: self._part(chunk, " "))

    def _part(self, chunk: str, before: str = "") -> bytes:
        if chunk.isalpha():  # letters alone are one word
            return self._word(before + chunk)
        return b"".join(map(self._word, self.words.find(before + chunk)))

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is not None:
            return ids
        if 4 * len(word) > LONGEST and len(letters := word.encode()) > LONGEST:
            self.ranks = self.ranks or read_ranks(self.path)
            return np.array(merge_long(letters, self.ranks), "<i4").tobytes()
        self.unknown.append(word)
        return (-len(self.unknown)).to_bytes(4, "little", signed=True)

    def _ids(self, text: str) -> bytes:
        plain, spaced = self.words.chunks(text)
        return b"".join(map(self.parts.__getitem__, plain)) + b"".join(map(self.spaced.__getitem__, spaced))

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of each text as 4 bytes each, and its unknown words, once each; -1 among the ids is the first of them."""
        coded = [self._ids(text) for text in texts]
        ids = np.frombuffer(bytearray().join(coded), "<i4")
        ends = np.cumsum([0, *map(len, coded)])
        gaps = np.flatnonzero(ids < 0)
        text = np.searchsorted(ends[1:] // 4, gaps, "right")
        listed, number = np.unique(text * (len(self.unknown) + 1) - ids[gaps], return_inverse=True)
        owner, word = np.divmod(listed, len(self.unknown) + 1)
        ids[gaps] = np.searchsorted(owner, text) - number - 1
        return (pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(ids)]),
                _lists(np.bincount(owner, minlength=len(texts)), pa.array([self.unknown[i - 1] for i in word], pa.string())))

    def trim(self) -> None:
        """Start anew once the memory is full; call it between batches."""
        if max(len(self.parts), len(self.spaced), len(self.unknown)) > bpe.REMEMBERED:
            for kept in (self.parts, self.spaced, self.unknown):
                kept.clear()


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values)


def fill(coded: pa.Array, folded: pa.ListArray) -> pa.ListArray:
    """The ids of each text, with the ids of its unknown words (``folded``) in their places."""
    ids = np.frombuffer(b"".join(coded.to_pylist()), "<i4")
    ends = np.cumsum(pc.binary_length(coded).to_numpy()) // 4
    words = folded.flatten()
    sizes, first = words.value_lengths().to_numpy(), np.cumsum(folded.value_lengths().to_numpy())
    gap = ids < 0
    at = np.flatnonzero(gap)
    word = np.r_[0, first][np.searchsorted(ends, at, "right")] - ids[at] - 1
    room = np.ones(len(ids), np.int64)
    room[at] = sizes[word]
    filled = np.repeat(ids, room)
    inside = np.cumsum(room[at]) - room[at]
    filled[np.repeat(gap, room)] = words.flatten().to_numpy()[
        np.repeat((np.cumsum(sizes) - sizes)[word] - inside, room[at]) + np.arange(room[at].sum())]
    stops = np.r_[0, np.cumsum(room)][np.r_[0, ends]]
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(filled, pa.int32()))


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
           frequent: int = FREQUENT) -> DataFrame:
    """``key, ids``: the token ids of every row of ``docs``, without special tokens.

    ``ranks_path`` is a rank file that every worker can open.  Null and empty
    texts have no ids; repeated rows are encoded each; other columns are
    ignored.  ``frequent`` bounds the words that are handed to every task and
    changes no id.
    """
    spark = docs.sparkSession
    ranks = rank_map(spark, read_ranks(ranks_path))
    common = count_words(docs.select(text)).where(F.octet_length("word") <= LONGEST).orderBy(
        F.desc("n"), "word").limit(frequent).select("word")
    table = _folded(common.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))), ranks,
                    lambda r: fold_merges(F.col("word"), r)).toArrow()
    ids = table["ids"].combine_chunks()
    packed, ends = ids.flatten().to_numpy().astype("<i4").tobytes(), np.cumsum(ids.value_lengths().to_numpy()) * 4
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    known = spark.sparkContext.broadcast(dict(zip(
        table["word"].to_pylist(), (packed[a:b] for a, b in zip(starts.tolist(), ends.tolist())))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(known.value, ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                coded = encoder.encode([t or "" for t in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([rows.column(0), *coded], ["k", "coded", "words"])
                encoder.trim()

    kind = docs.schema[key].dataType.simpleString()
    coded = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(
        run, f"k {kind}, coded binary, words array<string>")
    folded = _folded(coded, ranks, lambda r: F.transform("words", lambda word: fold_merges(word, r)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), fill(batch.column(1), batch.column(2))], [key, "ids"])

    return folded.select("k", "coded", "ids").mapInArrow(join, f"`{key}` {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for, piece by piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_path)
        pieces = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            joined = pieces.take(ids.flatten())  # its bytes lie one after another, so a text only needs its bounds
            bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
            _, ends, letters = joined.buffers()
            ends = np.frombuffer(ends, "<i4", len(joined) + 1) if len(joined) else np.zeros(1, "<i4")
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[bounds].copy()), letters])
            yield batch.append_column("decoded", texts)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(run, ", ".join([*fields, "decoded binary"]))


def digests(decoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, n_tokens, ids_sha256, decoded_sha256``: SHA-256 of the decimal ids, joined by one space, and of the bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            written = pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(ids.value_lengths().to_numpy())], pa.int32()), ids.flatten().cast(pa.string()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), ids.value_lengths().cast(pa.int64()),
                pa.array([sha256(t.as_buffer()).hexdigest() for t in pc.binary_join(written, " ")], pa.string()),
                pa.array([sha256(t.as_buffer()).hexdigest() for t in batch.column(2)], pa.string()),
            ], [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = decoded.schema[key].dataType.simpleString()
    return decoded.select(key, "ids", "decoded").mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
