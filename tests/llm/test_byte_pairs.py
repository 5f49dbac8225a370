import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from amrflow.llm import bpe, byte_pairs
from amrflow.llm.queries import RANKS

TEXTS = [
    "The cat's tail, it's 1234 metres long.", "", None, "  two  spaces \n and lines\r\n\t end ", " ", " x y",
    "Grüße aus Köln, 東京は晴れ。", "don't DON'T we'll", "\U0001F600 emoji\U0001F600\U0001F600", "qzxjk vbnmw " * 3, "a" * 5000,
    "abcdefghij" * 300, "<|endoftext|> is plain text", "The cat's tail, it's 1234 metres long.", "\x00\x1c\x85 control", "12345678901234567890",
]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@pytest.fixture(scope="module")
def library(ranks_path):
    import tiktoken

    pattern = bpe.PIECES.replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=byte_pairs.read_ranks(ranks_path), special_tokens={})


@pytest.mark.parametrize("frequent", [0, 5, 1000])
def test_ids_match_the_library_and_decode_to_the_text(spark, ranks_path, library, frequent):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").selectExpr(
        "doc_id", "text", "'x' ids", "1 k", "2 word")
    coded = byte_pairs.decode(byte_pairs.encode(docs, ranks_path, frequent=frequent), ranks_path)
    rows = {r.doc_id: r for r in coded.collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_no_documents(spark, ranks_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encode(docs, ranks_path).collect() == []


def test_long_words_merge_as_short_ones(ranks_path, library):
    ranks = byte_pairs.read_ranks(ranks_path)
    for word in (" internationalisation", "aaaaaaaaaaaaab", "zqxwv" * 40):
        assert byte_pairs.merge_long(word.encode(), ranks) == library.encode_ordinary(word)


def test_words_are_counted_over_all_texts(spark):
    texts = spark.createDataFrame([("a b b",), (None,), ("b  a",)], "text string")
    assert {r.word: r.n for r in byte_pairs.count_words(texts).collect()} == {"a": 1, " b": 2, "b": 1, " ": 1, " a": 1}


def test_unknown_words_are_filled_in_where_they_stand(ranks_path):
    known = {word: np.array(ids, "<i4").tobytes() for word, ids in {"a": [7], " b": [8, 9]}.items()}
    encoder = byte_pairs._Encoder(known, ranks_path)
    for _ in range(2):  # remembered parts give the same
        coded, words = encoder.encode(["", "a b", "q b r q", "a q q b", "r"])
        assert words.to_pylist() == [[], [], ["q", " r", " q"], [" q"], ["r"]]
        folded = pa.array([[], [], [[1], [2, 3], [4, 5, 6]], [[4, 5, 6]], [[2]]], pa.list_(pa.list_(pa.int32())))
        assert byte_pairs.fill(coded, folded).to_pylist() == [
            [], [7, 8, 9], [1, 8, 9, 2, 3, 4, 5, 6], [7, 4, 5, 6, 4, 5, 6, 8, 9], [2]]


def test_digests_are_those_of_decimal_ids_and_bytes(spark):
    coded = spark.createDataFrame([(1, [5, 40, 5], b"abc"), (2, [], b"")], "doc_id long, ids array<int>, decoded binary")
    rows = {r.doc_id: r for r in byte_pairs.digests(coded).collect()}
    for i, ids, text in ((1, b"5 40 5", b"abc"), (2, b"", b"")):
        assert (rows[i].ids_sha256, rows[i].decoded_sha256) == (sha256(ids).hexdigest(), sha256(text).hexdigest())
    assert [rows[1].n_tokens, rows[2].n_tokens] == [3, 0]
