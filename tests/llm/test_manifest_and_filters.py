import hashlib
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from amrflow.llm import filter_audit, manifest


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root and, for each leaf, its siblings before and after at every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [H(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 2}, {None: 1, "": 1}, {"a": 273, "b": 17, None: 16, "": 1, "é": 33},
    {f"s{i:02d}": i % 3 + 1 for i in range(18)},
])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(i, group, H(str(i))) for i, group in enumerate(g for g, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "doc_id long, source string, leaf string").selectExpr(
        "*", "doc_id % 7 low", "'own' tree", "'x' row")
    found = manifest.build_manifest(df, "source", "doc_id", "leaf").withColumn(
        "proof", manifest.proof_digest("path")).withColumn("folded", manifest.folded_root("leaf", "path"))
    got = {r.doc_id: r for r in found.collect()}
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, s, leaf in rows if s == g]) for g in groups}
    root, tops = plain_tree([trees[g][0] for g in groups])
    assert len(got) == len(rows)
    for g, top in zip(groups, tops):
        for (i, _, leaf), path in zip([r for r in rows if r[1] == g], trees[g][1]):
            steps = path + top
            assert (got[i].leaf, got[i].subroot, got[i].root, got[i].folded) == (leaf, trees[g][0], root, root)
            assert got[i].proof == H(*(before + after for before, after in steps))
            assert (got[i].low, got[i].tree, got[i].row) == (i % 7, "own", "x")


def test_changed_rows_do_not_verify_and_repeated_rows_do(spark):
    rows = spark.createDataFrame([(1, "a", "Text"), (1, "a", "Text"), (None, None, None), (2, "a", "")],
                                 "doc_id long, source string, text string")
    leaf, changed = manifest.row_digest(["doc_id", "text"]), manifest.row_digest(["doc_id", F.lower("text")])
    found = manifest.build_manifest(rows.select("doc_id", "source", leaf.alias("leaf"), changed.alias("shown")), "source", "doc_id", "leaf")
    got = found.select("doc_id", "leaf", (manifest.folded_root("shown", "path") == F.col("root")).alias("ok")).collect()
    assert sorted((r.doc_id or 0, r.ok) for r in got) == [(0, True), (1, False), (1, False), (2, True)]
    assert {r.leaf for r in got} == {H("1:1", "4:Text"), H("-", "-"), H("1:2", "0:")}


def test_manifest_of_no_rows(spark):
    assert manifest.build_manifest(spark.createDataFrame([], "tree string, key long, digest string")).collect() == []


def plain_failures(doc_id, text, texts):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, fails in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(i < doc_id and (t or "") == text for i, t in texts),
    }.items() if fails}


def test_filter_audit_matches_a_plain_run_of_every_order(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", long, long, long + " #", "SHOUT " * 60, "\x0b" + long.upper() + "\n", "a b " * 40, long + " é", "$", "$", " ", long]
    docs = [(i, t, ("x", "y", None)[i % 3]) for i, t in enumerate(texts)]
    labels = [(i, i % 2, int(i % 4 == 0)) for i in range(0, 13, 1) if i != 5] + [(3, None, None), (99, 1, 1)]
    cells = filter_audit.failed_filters(
        spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 mask", "2 n", "3 quality"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(cells).collect()}
    fails = {i: plain_failures(i, t, list(enumerate(texts))) for i, t, _ in docs}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    expected, shapley = {}, {}
    for part in ("x", "y", ""):
        ids = {i for i, _, s in docs if (s or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                failing = {i for i in ids if letter in fails[i]}
                gone = left & failing
                redundant, left = len(failing - left), left - failing
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                expected[part, order, step] = (len(left), len(gone), redundant, sum(fails[i] == {letter} for i in ids),
                                               len(gone & good), len(gone & toxic))
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_audit_of_no_documents(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], "part string, mask long, n long, good long, toxic long")).collect() == []


def test_repeated_ids_are_no_copies_of_themselves(spark):
    docs = spark.createDataFrame([(1, "t", "a"), (1, "t", "a"), (None, "t", "a"), (None, "u", "a")], "doc_id long, text string, source string")
    cells = filter_audit.failed_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert sorted((r.mask, r.n) for r in cells.collect()) == [(1, 3), (17, 1)]
