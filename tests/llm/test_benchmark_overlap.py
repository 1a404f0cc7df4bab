from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from casestar.llm import benchmark_overlap
from casestar.llm.benchmark_overlap import find_overlaps, hit_words, remove_overlaps


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, span=10):
    out = []
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for name, item in items:
            item = words_of(item)
            size = min(span, len(item))
            for k in range(len(item) - size + 1) if item else ():
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == item[k : k + size]:
                        hit.update(range(at, at + size))
                        found.add(str(name))
        out.append((i, len(words), len(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def made_up():
    """Texts made up for the test, from few words so that items overlap each other."""
    rng = random.Random(1)
    some = lambda n, letters="abc": [rng.choice(letters) for _ in range(n)]
    items = [(k, " ".join(some(rng.choice([4, 12, 30])))) for k in range(12)]
    items += [(50, "One two, THREE"), (51, None), (52, "!!"), (53, " ".join("pq" * 8)), (53, "one two")]
    docs = [(k, " ".join([*some(15, "abcd"), *rng.choice(items[:12])[1].split()[1:], *some(9, "xyz")])) for k in range(40)]
    docs += [(90, "so one Two-three!"), (91, None), (92, ""), (93, "one two"), (None, "one two three"), (3, docs[4][1])]
    return docs, items


@pytest.mark.parametrize(
    ("slice_words", "part_words", "pass_slices", "held_bytes"),
    [(10_000, 5_000, 40, 1 << 20), (90, 14, 40, 1 << 20), (90, 14, 2, 100), (10_000, 3, 40, 1 << 20)],
)
def test_matches_brute_force(spark, made_up, monkeypatch, slice_words, part_words, pass_slices, held_bytes):
    monkeypatch.setattr(benchmark_overlap, "PASS_SLICES", pass_slices)
    monkeypatch.setattr(benchmark_overlap, "HELD_BYTES", held_bytes)
    monkeypatch.setattr(benchmark_overlap, "PART_WORDS", part_words)
    docs, items = made_up
    frame = spark.createDataFrame(docs, "doc_id LONG, text STRING")
    found = find_overlaps(frame, spark.createDataFrame(items, "item_id LONG, text STRING"), slice_words=slice_words)
    rows = found.select("doc_id", "n_words", hit_words().alias("n"), F.array_sort("items")).collect()
    assert sorted(map(tuple, rows), key=repr) == brute_force(docs, items)


def test_no_items(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id LONG, text STRING")
    found = find_overlaps(frame, spark.createDataFrame([], "item_id LONG, text STRING")).first()
    assert (found.n_words, found.hits, found.items) == (2, [], [])


def test_passages_are_cut_and_covered_documents_go(spark):
    item = "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9 w10"
    around = " ".join(f"k{k}" for k in range(20))
    docs = [(1, f"{around} é. {item}, end."), (2, f"start {item}"), (3, around), (4, None)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id LONG, text STRING, hits STRING").drop("hits")
    kept = dict(map(tuple, remove_overlaps(frame, spark.createDataFrame([(0, item)], "item_id LONG, text STRING")).collect()))
    assert kept == {1: f"{around} é. , end.", 3: around, 4: None}


def test_cutting_keeps_columns_of_any_name(spark):
    item = " ".join(f"w{k}" for k in range(12))
    frame = spark.createDataFrame(
        [(7, "mine", 1, item + " end", 2.5, "x"), (8, None, 2, "clean", None, "y")],
        "n_words LONG, items STRING, doc_id LONG, text STRING, hits DOUBLE, `a.b` STRING",
    )
    kept = remove_overlaps(frame, spark.createDataFrame([(0, item)], "item_id LONG, text STRING"), most_covered=1)
    assert kept.columns == frame.columns
    assert sorted(map(tuple, kept.collect())) == [(7, "mine", 1, " end", 2.5, "x"), (8, None, 2, "clean", None, "y")]


def test_a_larger_benchmark_takes_no_more_passes(spark, monkeypatch):
    """Items made up for the test, ten times as many words as one automaton reads."""
    written = []
    monkeypatch.setattr(benchmark_overlap, "materialize", lambda frame, name: written.append(name) or frame)
    items = [(k, " ".join(f"w{k}x{j}" for j in range(20))) for k in range(100)]
    frame = spark.createDataFrame([(k, f"so {text} end") for k, text in items], "doc_id LONG, text STRING")
    found = find_overlaps(frame, spark.createDataFrame(items, "item_id LONG, text STRING"), slice_words=200)
    assert {(r.doc_id, *r["items"], r.n) for r in found.withColumn("n", hit_words()).collect()} == {(k, str(k), 20) for k in range(100)}
    assert written == ["benchmark-items"]
