"""Hard negatives against scoring all pairs in plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quotelake.llm import hard_negatives
from quotelake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, slot int, block int"


def expected(rows, every):
    """All windows of all anchors by the definition, from ``rows`` (vec_id, label, embedding)."""
    usable = {}
    for vec_id, label, vector in sorted(
            (r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])),
            key=lambda r: (r[0], r[1], [math.floor(256 * x) for x in r[2]]), reverse=True):
        usable[vec_id] = label, [math.floor(256 * x) for x in vector]
    out = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), vec_id, own)
            for vec_id, (own, other) in usable.items() if vec_id != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus]
            out |= {(anchor, positive, k + 1, s[1], -minus, -s[0]) for k, s in enumerate(window[:10])}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres: ties, copies of one vector, odd and short ones."""
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    out = []
    for vec_id in range(600):
        centre = rng.choice(centres)
        out.append((vec_id, rng.randrange(4), [round(x + rng.gauss(0, 0.4), 1) for x in centre]))
    out += [(vec_id, vec_id % 3, [0.5, 0.5, 0.5, 0.5, 0.5, 0.5]) for vec_id in range(600, 900)]
    out += [(900, None, [1.0] * 6), (901, 1, None), (902, 1, [1.0, None]), (903, 1, [math.nan] * 6),
            (904, 1, [math.inf] * 6), (910, 2, []), (920, 2, [0.3]), (None, 1, [1.0] * 6), (-10, 3, [0.2] * 9)]
    return out + [out[0], (20, 9, [9.0] * 6)]


@pytest.mark.parametrize("block_anchors", [8192, 20])
def test_matches_all_pairs(spark, rows, monkeypatch, block_anchors):
    monkeypatch.setattr(hard_negatives, "SLAB", 100)
    vectors = spark.createDataFrame([(*row, "x", 5, 6) for row in rows], SCHEMA).repartition(3)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_anchors=block_anchors).collect()
    want = expected(rows, 10)
    assert len(found) == len(want) > 500
    assert {tuple(row) for row in found} == want


def test_nothing_to_mine(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(10, 1, [1.0], "x", 1, 1)], SCHEMA)
    assert mine_hard_negatives(one, F.col("vec_id") % 10 == 0).count() == 0
