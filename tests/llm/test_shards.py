from __future__ import annotations

import random
import zlib

from casestar.llm.shards import shard_cuts, shard_documents


def smallest_capacity(sizes, shards):
    capacity = max(sizes)
    while True:
        used, filled = 1, 0
        for s in sizes:
            used, filled = (used, filled + s) if filled + s <= capacity else (used + 1, s)
        if used <= shards:
            return capacity
        capacity += 1


def test_capacity_is_the_smallest_possible(spark):
    rng = random.Random(3)
    for sizes in ([5], [1, 1, 1, 1], [rng.randint(1, 60) for _ in range(80)], [900, *[3] * 40]):
        groups = spark.createDataFrame([(k, s) for k, s in enumerate(sizes)], "slice INT, size LONG")
        capacity, cuts = shard_cuts(groups, 6).first()
        parts = [sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)])]
        assert capacity == smallest_capacity(sizes, 6) == max(parts) and len(parts) <= 6


def test_a_hot_group_leaves_the_other_shards_even(spark):
    rng = random.Random(7)
    for at in (0, 130, 700, 1999):
        sizes = [rng.randint(50, 150) for _ in range(2000)]
        sizes[at] = 100_000
        capacity, cuts = shard_cuts(spark.createDataFrame(list(enumerate(sizes)), "slice INT, size LONG"), 16).first()
        parts = sorted(sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)]))
        assert len(parts) == 16 and parts[-1] == capacity == 100_000
        assert parts[-2] < 1.25 * parts[0], (at, parts)


def test_all_shards_are_used_within_the_capacity(spark):
    rng = random.Random(8)
    for _ in range(12):
        sizes = [rng.choice([1, 5, 30, 400]) for _ in range(rng.randint(3, 40))]
        capacity, cuts = shard_cuts(spark.createDataFrame(list(enumerate(sizes)), "slice INT, size LONG"), 6).first()
        parts = [sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)])]
        assert len(parts) == min(6, len(sizes)) and min(parts) > 0 and max(parts) == capacity == smallest_capacity(sizes, 6)


def test_documents_are_placed_once_with_their_copies(spark):
    rng = random.Random(4)
    rows = [(k, "wörd " * rng.randint(0, 30) + str(k % 170)) for k in range(400)]
    rows += [(400, None), (401, ""), (None, "x"), (None, None), (5, rows[5][1]), *[(500 + k, "hot text") for k in range(200)]]
    got = shard_documents(spark.createDataFrame(rows, "doc_id LONG, text STRING"), 4).collect()
    crc = lambda t: zlib.crc32((t or "").encode())
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=repr) == sorted(
        ((i, len((t or "").encode()) + 1, crc(t)) for i, t in rows), key=repr
    )
    home, slots, filled = {}, {}, {}
    for r in got:
        assert home.setdefault(r.text_crc32, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
        filled[r.shard] = filled.get(r.shard, 0) + r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = {}
    for r in got:
        groups[r.text_crc32] = groups.get(r.text_crc32, 0) + r.size
    assert set(filled) <= set(range(4)) and max(filled.values()) <= sum(filled.values()) / 4 + max(groups.values())


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id LONG, text STRING")).collect() == []
