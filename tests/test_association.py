"""Gene associations against SQL and against the textbook sums over whole 2x2 tables."""

from __future__ import annotations

import math
import random

import pytest

from amrflow.operators.association import gene_associations


def test_p_values_are_those_of_whole_tables(spark):
    draw = random.Random(1)
    rows = [("drug", f"s{i}", draw.randint(0, 1), f"strain{i % 4}") for i in range(80)] + [("drug", "alone", 1, "rare")]
    # made-up genes: at random, following the label, in everyone, in one strain, only where nothing else is
    genes = {"random": lambda i, y, s: draw.random() < 0.4, "causal": lambda i, y, s: y == 1 and i != "s3" or i == "s4",
             "core": lambda i, y, s: True, "marker": lambda i, y, s: s == "strain1", "single": lambda i, y, s: i == "alone"}
    held = [(i, g) for _, i, y, s in rows for g, has in genes.items() if has(i, y, s)]
    found = {r.gene: r for r in gene_associations(
        spark.createDataFrame(rows, "drug string, sample_id string, label int, stratum string"),
        spark.createDataFrame(held, "sample_id string, gene string")).collect()}
    want = {}
    for gene in genes:
        excess = variance = 0.0
        for stratum in {r[3] for r in rows}:
            inside = [(y, (i, gene) in held) for _, i, y, s in rows if s == stratum]
            n, ns, has = len(inside), sum(y for y, _ in inside), sum(h for _, h in inside)
            excess += sum(y and h for y, h in inside) - ns * has / n
            variance += ns * (n - ns) * has * (n - has) / (n * n * (n - 1)) if n > 1 else 0
        want[gene] = math.erfc(math.sqrt(excess ** 2 / variance / 2)) if variance else None
    assert {g for g, p in want.items() if p is None} == {"core", "marker", "single"}
    for gene, p in want.items():
        assert found[gene].p_value == (p if p is None else pytest.approx(p))
    low, high = want["causal"], want["random"]
    assert found["random"].q_value == pytest.approx(high) and found["core"].q_value is None
    assert found["causal"].q_value == pytest.approx(min(2 * low, high)) and found["causal"].q_value < 1e-6
