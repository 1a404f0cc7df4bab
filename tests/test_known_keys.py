"""Rows with a partner are always marked, and few others are."""

from __future__ import annotations

from pyspark.sql import functions as F

from casestar.operators import known_keys
from casestar.operators.known_keys import mark_known


def test_no_partner_is_missed(spark, monkeypatch):
    rows = spark.range(-5000, 15000).select(F.col("id").alias("key"), F.col("id").cast("string").alias("value"))
    rows = rows.unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS key, 'none' AS value"))
    known = rows.where("key % 20 = 0 OR key IS NULL").select("key")
    for most in (1 << 28, 1 << 15):
        monkeypatch.setattr(known_keys, "MOST_BITS", most)
        marked = mark_known(rows, known, ["key"])
        assert marked.columns == ["key", "value", "_known"]
        found = marked.collect()
        assert len(found) == 20001
        assert all(r._known for r in found if r.key is None or r.key % 20 == 0)
        assert sum(r._known for r in found) < 1001 + 1200
    assert not any(r._known for r in mark_known(rows, known.limit(0), ["key"]).collect())
