from math import floor, isfinite

import numpy as np
import pytest

from tremorlake.llm import hard_negatives
from tremorlake.llm.hard_negatives import mine_hard_negatives, score_intervals, sign_codes


def brute_force(rows, every=50, positives=5, negatives=3):
    usable = [(i, l, [floor(256 * x) for x in v]) for i, l, v in rows if l is not None and v and all(x is not None and isfinite(x) for x in v)]
    found = []
    for anchor, label, q in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, q)), i, l) for i, l, v in usable if i != anchor and len(v) == len(q))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(i, -s) for s, i, l in scored if l != label and 50 * -p <= 100 * -s <= 95 * -p][:negatives]
            found += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(found)


def test_intervals_hold_the_true_scores():
    vectors = np.random.default_rng(1).integers(-300, 300, (500, 70))
    for anchor in vectors[:20]:
        low, high = score_intervals(*sign_codes(vectors), anchor)
        assert ((low <= vectors @ anchor) & (vectors @ anchor <= high)).all()


@pytest.mark.parametrize("block_values", [1 << 19, 1 << 10])
def test_equals_a_comparison_of_all_pairs(spark, odd, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    vectors = spark.read.parquet(f"{odd}/embeddings.parquet")
    rows = [(r.vec_id, r.label, r.embedding) for r in vectors.collect()]
    assert sorted(map(tuple, mine_hard_negatives(vectors).collect())) == brute_force(rows)


def test_odd_rows(spark):
    # Made-up vectors: ties, a zero vector, one of another length, and rows that take no part.
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.9]), (2, 1, [1.0, 0.9]), (3, 2, [0.9, 0.8]), (4, 3, [0.9, 0.8]), (5, 2, [0.0, 0.0])]
    rows += [(6, 2, [0.9, 0.8, 0.1]), (7, None, [0.9, 0.8]), (8, 2, None), (9, 2, []), (11, 2, [0.9, None]), (12, 2, [0.9, float("nan")]), (13, 2, [float("inf"), 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "'x' as code", "1 as width", "2 as id")
    found = sorted(map(tuple, mine_hard_negatives(frame).collect()))
    assert found == brute_force(rows) and [r[:4] for r in found] == [(0, 1, 1, 3), (0, 1, 2, 4), (0, 2, 1, 3), (0, 2, 2, 4)]


def test_repeated_and_missing_rows(spark):
    schema = "vec_id long, label int, embedding array<double>"
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 1.0]), (3, 2, [0.8, 0.8]), (3, 2, [0.8, 0.8])]
    assert [r.negative_id for r in mine_hard_negatives(spark.createDataFrame(rows, schema)).collect()] == [3, 3]
    assert mine_hard_negatives(spark.createDataFrame([], schema)).count() == 0
