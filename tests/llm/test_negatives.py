"""Hard negatives against a search of all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import negatives
from orderlens.llm.negatives import mine_negatives, quantised, usable


def brute_force(rows, every):
    out = []
    for a, label, v in rows:
        if a % every:
            continue
        scores = [(int(np.dot(v, w)), i, other) for i, other, w in rows]
        best = sorted(scores, key=lambda s: (-s[0], s[1]))
        for p, i, _ in [s for s in best if s[2] == label and s[1] != a][:5]:
            near = [s for s in best if s[2] != label and 80 * p <= 100 * s[0] <= 100 * p][:5]
            out += [(a, i, rank + 1, n, p, q) for rank, (q, n, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("spread", [3, 400])
def test_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "TILE", 64)
    monkeypatch.setattr(negatives, "LEAF", 8)
    monkeypatch.setattr(negatives, "CELL_QUERIES", 20)
    rng = np.random.default_rng(spread)
    rows = [(i, int(rng.integers(3)), rng.integers(-spread, spread, 6).astype(float).tolist()) for i in range(500)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(200)]  # one very common vector
    given = spark.createDataFrame(rows, "id long, label long, vector array<double>")
    got = mine_negatives(given, F.col("id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 20)


def test_odd_vectors(spark):
    rows = [(0, 1, [0.5, -0.001]), (1, 1, None), (2, 1, [float("nan"), 1.0]), (3, 1, [float("inf")]), (4, 1, [None, 1.0]), (5, None, [1.0]), (6, 1, []), (7, 1, [0.5])]
    given = spark.createDataFrame(rows, "id long, label long, vector array<float>")
    kept = given.where(usable(F.col("vector"))).withColumn("vector", quantised(F.col("vector")))
    assert {r.id: r.vector for r in kept.collect()} == {0: [128.0, -1.0], 5: [256.0], 6: [], 7: [128.0]}
    assert mine_negatives(kept.where("id in (0, 7)").withColumn("label", F.col("id")), F.lit(True)).count() == 0
    one = kept.where("id != 5").unionByName(kept.where("id = 5").withColumn("label", F.lit(9)).withColumn("vector", F.array(F.lit(128.0))))
    assert [tuple(r) for r in mine_negatives(one, F.col("id") == 0).collect()] == [(0, 7, 1, 5, 16384, 16384)]
    assert mine_negatives(kept.where("false"), F.lit(True)).count() == 0
