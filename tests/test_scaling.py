"""Steps over the whole lake that must not hold or move more than they need, checked by their plans and results."""

from __future__ import annotations

import datetime
import random

from casestar.llm import similar_documents
from casestar.operators.complete_totals import placed_reports
from casestar.operators.known_keys import mark_known
from casestar.session import materialize, scratch_path
from casestar.sources.buckets import BucketedTable
from casestar.streaming import jobs
from tests.helpers import lake_rows

DAY = datetime.date(2021, 1, 1)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_nearest_places_without_reading_all_later_reports(spark):
    rng = random.Random(3)
    rows = [
        {"unit_id": unit, "tanggal": str(DAY + datetime.timedelta(day)), "kode_prov": rng.choice(["11", "12", None]), "kode_kab": rng.choice(["1101", "1102", "9999", None])}
        for unit in (1, 2, None)
        for day in rng.sample(range(90), 40)
    ]
    for number, row in enumerate(rows):
        row["_default"] = number
    listed = {"1101", "1102"}
    regions = spark.createDataFrame([(x,) for x in sorted(listed)], "kode_kab string")

    def own(row):
        return (row["kode_prov"], row["kode_kab"]) if row["kode_prov"] and row["kode_kab"] in listed else None

    def place(row):
        fits = [
            (abs((datetime.date.fromisoformat(o["tanggal"]) - datetime.date.fromisoformat(row["tanggal"])).days), o["tanggal"], own(o))
            for o in rows
            if o["unit_id"] == row["unit_id"] and own(o)
            and row["kode_prov"] in (None, o["kode_prov"])
            and (row["kode_kab"] not in listed or row["kode_kab"] == o["kode_kab"])
        ]
        return own(row) or (min(fits)[2] if fits else None)

    found = placed_reports(lake_rows(spark, rows), regions)
    assert {r.suspect_discarded: (r.place and tuple(r.place), r.is_own) for r in found.collect()} == {i: (place(r), own(r) is not None) for i, r in enumerate(rows)}
    assert "unboundedfollowing" not in plan_of(found).lower()


def _stored(monkeypatch, module):
    stored = {}

    def store(df, label):
        stored[label] = df
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", store)
    return stored


def test_texts_are_not_shuffled_to_meet_few_candidates(spark, tmp_path, monkeypatch):
    stored = _stored(monkeypatch, similar_documents)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    texts = [(i, " ".join(f"w{i // 2}x{k}" for k in range(40)) + f" end{i}") for i in range(40)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    try:
        spark.conf.set(threshold, "100KB")
        found = similar_documents.similar_documents(spark.read.parquet(str(tmp_path / "documents")))
        plan = plan_of(stored["similar-documents"])
    finally:
        spark.conf.set(threshold, before)
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - i % 2 for i in range(40)}
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "candidate-blocks" in stored  # the planner knows the size of a written list only


def test_only_texts_of_candidates_are_shuffled(spark, tmp_path, monkeypatch):
    stored = _stored(monkeypatch, similar_documents)
    moved = []

    def mark(rows, known, keys):
        marked = mark_known(rows, known, keys)
        moved.append((rows.count(), marked.where("_known").count()))
        return marked

    monkeypatch.setattr(similar_documents, "mark_known", mark)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    # Texts made up for the test: two are alike, all others differ.
    texts = [(i, " ".join(f"w{max(i, 1)}x{k}" for k in range(40)) + f" end{i}") for i in range(400)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    try:
        spark.conf.set(threshold, "-1")
        found = similar_documents.similar_documents(spark.read.parquet(str(tmp_path / "documents")))
        plan = plan_of(stored["similar-documents"])
        assert {r.doc_id: r.class_id for r in found.collect()} == {i: 0 if i == 1 else i for i in range(400)}
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" in plan and plan.count("BroadcastHashJoin") == 1
    assert moved[0][0] == 400 and 2 <= moved[0][1] <= 40


def test_a_merge_joins_only_rows_that_can_change(spark):
    table = BucketedTable(spark, scratch_path(spark, "test-few"), ["id"], 4)
    table.create(spark.range(4000).selectExpr("id % 2000 AS id", "0L AS value"), distinct=True)
    joined = []

    def combine(rows, changes):
        joined.append(rows.count())
        return rows.join(changes.withColumnRenamed("value", "new"), "id", "left").selectExpr("id", "coalesce(new, value) AS value")

    table.merge(spark.range(0, 2000, 100).selectExpr("id", "1L AS value"), combine)
    assert sorted(map(tuple, table.read().select("id", "value").collect())) == [(i, int(i % 100 == 0)) for i in range(2000)]
    assert 20 <= joined[0] <= 200


def test_lateness_keeps_only_sums_of_a_batch(spark, small_dir, monkeypatch):
    stored = _stored(monkeypatch, jobs)
    root = scratch_path(spark, "test-sums")
    spark.read.parquet(f"{small_dir}/case_reports.parquet").write.parquet(f"{root}/landing")
    jobs.run_daily_totals_with_lateness(jobs.read_landing(spark, f"{root}/landing", jobs.LAKE_DDL), f"{root}/o", f"{root}/c")
    assert "arrived-totals" in stored
