"""Hard negatives against a plain search over all pairs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlytics.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, bound string"


def brute_force(rows, is_anchor):
    usable = {}
    for i, v, label, _ in rows:
        if i is None or v is None or label is None or any(x is None or not math.isfinite(x) or abs(x) > 1e9 for x in v):
            continue
        usable[i] = min(usable.get(i, (math.inf,)), (label, [math.floor(256 * x) for x in v]))
    found = Counter()
    for a, (label, v) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(s, i) for s, i, other in scored if other != label and 80 * -positive <= 100 * -s <= 100 * -positive]
            found.update((a, p, rank, n, -positive, -s) for rank, (s, n) in enumerate(fitting[:5], 1))
    return found


def invented_vectors(n, spread, seed):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, spread) + (i % 3 == k) * spread for k in range(13)], rng.randrange(4), "clash") for i in range(n)]
    same = rows[5][1]
    rows += [(n + i, same, i % 4, None) for i in range(40)]  # many ties
    odd = [None, [None] * 13, [float("nan")] * 13, [float("inf")] * 13, [1e300] * 13, [], [0.0] * 13, [0.5] * 4]
    rows += [(2 * n + i, v, 1, None) for i, v in enumerate(odd)]
    return rows + [(3 * n, same, None, None), (None, same, 1, None), rows[0], (10, same, 0, None), (10, rows[1][1], 0, None)]


@pytest.mark.parametrize("spread", [0.2, 3_000.0])
def test_negatives_match_all_pairs(spark, spread):
    rows = invented_vectors(1_100, spread, 8)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert Counter(tuple(r) for r in found.collect()) == expected and len(expected) > 500


def test_without_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_are_exact_for_long_components():
    rng = np.random.default_rng(2)
    for size in (1, 300, 2**16, 2**27):
        vectors = rng.integers(-size, size + 1, (50, 19))
        candidates = hard_negatives.Candidates(np.arange(50), np.zeros(50, int), vectors)
        assert (candidates.scores(vectors) == vectors @ vectors.T).all()
