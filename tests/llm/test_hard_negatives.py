"""Hard negatives against a brute-force search."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, near long, rank string, codes int"
ROWS = [c for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")]


def brute(rows, anchors, positives=5, negatives=10):
    usable = {}
    for i, label, v in sorted((r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])),
                              key=lambda r: (r[0], r[1], [math.floor(256 * float(np.float32(x))) for x in r[2]])):
        usable.setdefault(i, (label, [math.floor(256 * float(np.float32(x))) for x in v]))
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a in anchors:
        if a not in usable:
            continue
        label, v = usable[a]
        scores = sorted(((-dot(v, w), i, other == label) for i, (other, w) in usable.items() if i != a))
        for s, p, _ in [x for x in scores if x[2]][:positives]:
            fit = [(t, i) for t, i, same in scores if not same and -30 * s <= -100 * t <= -90 * s][:negatives]
            out |= {(a, p, k, i, -s, -t) for k, (t, i) in enumerate(fit, 1)}
    return out


def found(df):
    return {tuple(r[c] for c in ROWS) for r in df.collect()}


@pytest.fixture(scope="module")
def rows():
    """Invented vectors: clusters of 48 components, copies, ties, short ones and broken ones."""
    rng = random.Random(8)
    centre = [[rng.gauss(0, 1) for _ in range(48)] for _ in range(4)]
    out = [(i, rng.choice([0, 0, 1, 2, 3]), [c + rng.gauss(0, 0.8) for c in rng.choice(centre)]) for i in range(500)]
    out += [(500 + i, i % 3, out[20][2]) for i in range(60)]  # copies under several labels
    out += [(600, None, centre[0]), (610, 1, None), (620, 1, [None] * 48), (630, 1, [math.nan] * 48), (640, 1, [math.inf] + [0.0] * 47),
            (650, 9, centre[1]), (660, 1, [1.0, 2.0]), (670, 1, []), (680, 2, [-x for x in centre[0]]), (20, 0, centre[2]), out[30], out[30]]
    return out


@pytest.mark.parametrize("block", [16_384, 150])
def test_matches_brute_force(spark, rows, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    df = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(3)
    expected = brute(rows, range(0, 700, 10))
    assert found(hard_negatives.mine(df, F.col("vec_id") % 10 == 0)) == expected and len(expected) > 500


def test_large_numbers_are_scored_exactly(spark):
    big = [(i, i % 2, [(1 << 22) + 3.0 * i, 5.0 - i, 2.0 ** 21]) for i in range(40)]
    df = spark.createDataFrame(big, "vec_id long, label int, embedding array<double>")
    low = hard_negatives.mine(df, F.col("vec_id") < 4, easiest=0, hardest=100)
    exact = {i: [math.floor(256 * x) for x in v] for i, _, v in big}
    rows = low.collect()
    assert rows and all(r["negative_score"] == sum(a * b for a, b in zip(exact[r["anchor_id"]], exact[r["negative_id"]])) for r in rows)


def test_intervals_hold_the_product():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(0, 40, (2000, 100))).astype(np.int64)
    block = hard_negatives.Candidates(np.arange(2000), np.zeros(2000), vectors, *hard_negatives.encode(vectors))
    for anchor in vectors[:20]:
        lower, upper = block.intervals(anchor)
        true = vectors @ anchor
        assert (lower <= true).all() and (true <= upper).all()
        assert (upper - lower).mean() < 0.5 * np.linalg.norm(anchor) * np.linalg.norm(vectors, axis=1).mean()


def test_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(nothing, F.lit(True)).count() == 0
