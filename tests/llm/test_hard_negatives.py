"""Hard negatives against a full comparison of all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as mining


def plain_negatives(rows, every, positives=5, negatives=5):
    vectors = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    labels, found = {i: label for i, _, label in rows}, []
    for a in (i for i in vectors if i % every == 0):
        order = sorted((-int(vectors[a] @ v), i) for i, v in vectors.items() if i != a and len(v) == len(vectors[a]))
        for score, p in [x for x in order if labels[x[1]] == labels[a]][:positives]:
            near = [x for x in order if labels[x[1]] != labels[a] and 80 * -score <= 100 * -x[0] <= 100 * -score][:negatives]
            found += [(a, p, rank + 1, i, -score, -s) for rank, (s, i) in enumerate(near)]
    return sorted(found)


def mined(spark, rows, every):
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, windows string")
    return sorted(map(tuple, mining.hard_negatives(frame, F.col("vec_id") % every == 0).collect()))


def test_negatives_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(mining, "CELL", 8)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 9))
    rows = [(i, np.float32(centres[i % 6] + rng.standard_normal(9)).tolist(), int(rng.integers(0, 3))) for i in range(700)]
    rows += [(1000 + i, rows[20][1], i % 3) for i in range(12)]
    rows += [(2000, [1.0, 0.5], 1), (2001, [1.0, 0.5], 1), (2002, [0.9, 0.5], 2), (2010, [0.0] * 9, 1), (2020, [0.5], 4), (2021, [0.5], 4), (2022, [0.5], 5)]
    want = plain_negatives(rows, 10)
    unusable = [(3000, None, 1), (3010, rows[0][1], None), (3020, [None] * 9, 1), (3030, [float("nan")] * 9, 2), (3040, [float("inf")] * 9, 2),
                (3050, [], 1), (None, rows[0][1], 1), rows[0], rows[20]]
    assert len(want) > 500 and mined(spark, rows + unusable, 10) == want


def test_visit_ends_before_all_cells_are_seen(monkeypatch):
    monkeypatch.setattr(mining, "CELL", 32)
    rng = np.random.default_rng(4)
    centres = 400 * rng.standard_normal((40, 8))
    values = np.floor(np.repeat(centres, 200, axis=0) + rng.standard_normal((8_000, 8)))
    index = mining.MultiIndex(np.arange(8_000), np.zeros(8_000, dtype=int), values)
    seen = []
    cells = index.cells
    index.cells = lambda anchor: (seen.append(c) or c for c in cells(anchor))
    found = index.best(-1, 0, values[0], [(-mining._ANY, mining._ANY)], True, 5)[0]
    assert found == sorted(zip((-(values @ values[0])).tolist(), range(8_000)))[:5]
    assert len(seen) < (len(index.starts) - 1) / 2


def test_empty_table_and_lonely_anchor(spark):
    assert mined(spark, [], 10) == [] == mined(spark, [(10, [1.0, 2.0], 1)], 10)
