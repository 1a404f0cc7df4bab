from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from casestar.llm import compression_quality
from casestar.llm.compression_quality import fit_quality, keep_good, score_quality


def made_up_documents(count):
    """Prose-like and junk texts made up for the test."""
    rng = random.Random(9)
    syllables = ["ka", "lo", "mi", "ter", "an", "so", "vel", "ri"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    rows = []
    for k in range(count):
        words = [word() for _ in range(rng.randint(30, 300))]
        good = k % 3 > 0
        rows.append((k, " ".join(words) if good else " ".join(w.upper() + rng.choice(["!!", "$$$"]) for w in words), int(good)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_documents(400)
    docs = [r[:2] for r in rows] + [(1000, None), (1001, ""), (1002, "x"), (None, rows[1][1]), (5, rows[5][1])]
    frame = spark.createDataFrame([(*d, 0.0) for d in docs], "doc_id LONG, text STRING, difference DOUBLE")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 4], "doc_id LONG, quality INT")
    model = fit_quality(frame, labels)
    scored = score_quality(frame, model).collect()
    assert len(scored) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    truth = {i: q for i, _, q in rows if i % 4 == 0}
    right = [r.predicted == truth[r.doc_id] for r in scored if r.doc_id in truth]
    assert sum(right) / len(right) > 0.95
    kept = keep_good(frame, model)
    assert kept.columns == frame.columns and kept.count() == sum(r.predicted for r in scored)


def test_without_two_kinds_of_labels(spark):
    frame = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id LONG, text STRING")
    labels = spark.createDataFrame([(1, 1)], "doc_id LONG, quality INT")
    assert [r.predicted for r in score_quality(frame, fit_quality(frame, labels)).collect()] == [1, 1]
    none = fit_quality(frame, labels.where(F.lit(False)))
    assert {round(r.score, 6) for r in score_quality(frame, none).collect()} == {0.5}
    assert score_quality(frame.where(F.lit(False)), none).collect() == []


def test_a_small_sample_keeps_the_share_of_good_labels(spark):
    """Labels made up for the test: nine of ten are good, whatever the text."""
    rows = [(k, text, int(k % 10 > 0)) for k, text, _ in made_up_documents(1000)]
    frame = spark.createDataFrame([r[:2] for r in rows], "doc_id LONG, text STRING")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id LONG, quality INT")
    whole, sampled = (
        score_quality(frame, fit_quality(frame, labels, n)).agg(F.avg("score")).first()[0] for n in (1000, 80)
    )
    assert abs(whole - 0.9) < 0.05 and abs(sampled - whole) < 0.05


def test_labels_are_cut_to_the_sample_before_they_are_ranked(spark, monkeypatch, capsys):
    """Labels made up for the test; only the sample may reach the ranking."""
    frame = spark.createDataFrame([r[:2] for r in made_up_documents(60)], "doc_id LONG, text STRING")
    labels = spark.range(60).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS quality")
    monkeypatch.setattr(compression_quality.F, "broadcast", lambda sample: sample.explain() or sample)
    fit_quality(frame, labels, 20)
    plan = capsys.readouterr().out
    assert plan.count("TakeOrderedAndProject(limit=20") == 2 and plan.index("Window") < plan.index("TakeOrderedAndProject")


def test_dictionary_pieces_come_from_whole_texts():
    """Numbered pieces made up for the test."""
    size = compression_quality.PIECE_BYTES
    text = "".join(f"{k:0{size}d}" for k in range(4000))
    batch = pa.record_batch([pa.array([1, 0], pa.int32()), pa.array([text, text])], names=["quality", "text"])
    found = next(compression_quality._sample_pieces({1: 0.25, 0: 1.0})(iter([batch]))).to_pylist()
    places = [int(r["piece"]) for r in found if r["quality"] == 1]
    assert 850 < len(places) < 1150 and places[0] < 40 and places[-1] > 3960
    assert [int(r["piece"]) for r in found if r["quality"] == 0] == list(range(4000))
