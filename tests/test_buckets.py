"""Partial replacement of a bucketed table, also after a stop while buckets are replaced."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casestar.session import scratch_path
from casestar.sources.buckets import BucketedTable


@pytest.fixture
def table(spark):
    made = BucketedTable(spark, scratch_path(spark, "test-buckets"), ["id"], 16)
    made.create(spark.range(2000).withColumn("value", F.col("id") * 2))
    return made


def files(table):
    """Each file of the table with its bucket."""
    rows = table.spark.read.parquet(table.path).select("bucket", F.input_file_name().alias("file")).distinct().collect()
    return {(r.bucket, r.file) for r in rows}


def values(table):
    rows = table.read().collect()
    found = {r.id: r.value for r in rows}
    assert len(found) == len(rows)
    return found


def test_few_changes_rewrite_only_their_buckets(spark, table):
    before = files(table)
    changes = spark.createDataFrame([(5, -1), (9999, -2)], "id BIGINT, value BIGINT")
    touched = table.upsert(changes)
    assert 1 <= len(touched) <= 2
    assert {f for f in files(table) if f[0] not in touched} == {f for f in before if f[0] not in touched}
    assert not {f for f in files(table) if f[0] in touched} & before
    assert values(table) == {k: 2 * k for k in range(2000)} | {5: -1, 9999: -2}
    assert table.upsert(changes.limit(0)) == []


def test_a_stop_while_buckets_are_replaced_is_made_good(spark, table, monkeypatch):
    changes = spark.range(0, 2000, 100).withColumn("value", F.lit(7).cast("bigint"))

    def stop(name):
        # A touched bucket is empty, as if the job had stopped between removing and adding its files.
        new = spark.read.parquet(f"{table.path}/_new-{name}")
        bucket = new.agg(F.min("bucket")).first()[0]
        new.drop("bucket").limit(0).write.mode("overwrite").parquet(f"{table.path}/bucket={bucket}")
        raise RuntimeError("stopped while replacing buckets")

    with monkeypatch.context() as patch:
        patch.setattr(table, "_replace", stop)
        with pytest.raises(RuntimeError):
            table.upsert(changes)
    again = BucketedTable(spark, table.path, ["id"], 16)
    again.upsert(changes)
    assert values(again) == {k: 7 if k % 100 == 0 else 2 * k for k in range(2000)}
    again.recover()
    assert len(values(again)) == 2000


def test_unchanged_rows_are_written_without_a_shuffle(spark, table, monkeypatch):
    plans, write = [], table._write

    def noted(rows, *args):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write(rows, *args)

    monkeypatch.setattr(table, "_write", noted)
    changes = spark.createDataFrame([(5, -1)], "id BIGINT, value BIGINT")
    table.upsert(changes)
    assert plans[0].startswith("Union")
    monkeypatch.setattr("casestar.sources.buckets._TIDY", 1)
    table.upsert(changes)
    assert plans[2].startswith("RebalancePartitions")
    assert values(table) == {k: 2 * k for k in range(2000)} | {5: -1}
