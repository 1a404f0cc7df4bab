from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from casestar.llm import rotated_codes
from casestar.llm.rotated_codes import nearest_neighbours

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, rank INT"


def brute_force(rows, k):
    kept = {}
    for i, v in rows:
        if i is None or v is None or None in v or not np.isfinite(v).all() or not any(v):
            continue
        kept[i] = min(kept.get(i, v), v)
    out = set()
    for q in [i for i in kept if i % 5 == 0]:
        near = [
            (float(np.sqrt(((np.array(kept[q], np.float32).astype(float) - np.array(v, np.float32)) ** 2).sum())), i)
            for i, v in kept.items()
            if i != q and len(v) == len(kept[q])
        ]
        out.update((q, rank, i) for rank, (_, i) in enumerate(sorted(near)[:k], 1))
    return out


def test_neighbours_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 24)) * 2
    rows = [(k, (centres[k % 4] + rng.normal(size=24)).astype(np.float32).tolist()) for k in range(400)]
    rows += [(400 + k, rows[5][1]) for k in range(40)]  # ties
    bad = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None, *[1.0] * 23]]
    rows += [(500 + k, v) for k, v in enumerate(bad)]
    rows += [(None, rows[0][1]), rows[10], (600, [1.0, 2.0]), (601, [1.0, 3.0]), (605, [1.0])]
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    for block in (8192, 100):
        monkeypatch.setattr(rotated_codes, "CANDIDATE_BLOCK", block)
        monkeypatch.setattr(rotated_codes, "QUERY_BLOCK", block // 4)
        got = {(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(frame, F.col("vec_id") % 5 == 0, 10).collect()}
        want = brute_force(rows, 10)
        assert len(got & want) >= 0.99 * len(want) and len(got) == len(want)


def test_very_long_vectors_hide_no_neighbours(spark):
    rng = np.random.default_rng(6)
    rows = [(k, rng.normal(size=16).astype(np.float32).tolist()) for k in range(300)]
    rows += [(1000, [1e30, *[0.0] * 15]), (1005, [*[0.0] * 15, -3e38])]
    got = nearest_neighbours(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), F.col("vec_id") % 5 == 0, 10).collect()
    want = {r for r in brute_force(rows, 10) if r[0] < 1000}
    assert {(r.query_id, r.rank, r.vec_id) for r in got if r.query_id < 1000} == want
    assert len(got) == len(want) + 20


def test_empty_table(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_bounds_hold_the_distance():
    rng = np.random.default_rng(4)
    vectors, queries, centre = rng.normal(size=(500, 64)), rng.normal(size=(20, 64)), np.zeros(64)
    turn = rotated_codes.rotation(64)
    low, high = rotated_codes.distance_bounds(queries, *rotated_codes.encode(vectors, centre, turn), centre, turn)
    exact = ((queries[:, None] - vectors[None]) ** 2).sum(axis=2)
    assert ((low <= exact) & (exact <= high)).mean() > 0.99 and (low > 0).mean() > 0.9
