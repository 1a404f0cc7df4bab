"""A Parquet table cut by the hash of its key, in which a change rewrites only the buckets it touches.

Spark's dynamic partition overwrite replaces whole buckets.  Replacing several
is no single step, so a merge first writes the new buckets aside and notes them
in ``<path>/_merges`` (files whose name starts with an underscore are no part of
the table).  If a run stops while buckets are being replaced, the next merge, or
``recover``, replaces them again from what was written aside, so the table ends
as if nothing had happened.  One merge may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casestar.operators.common import first_rows
from casestar.operators.known_keys import mark_known
from casestar.session import materialize

_MERGES = "name STRING, done BOOLEAN"
_TIDY = 16


class BucketedTable:
    """The table at ``path``; rows with equal ``keys`` share one of ``buckets`` folders.

    Choose the number of buckets so that one fits a few tasks: it is fixed once
    the table is written.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64) -> None:
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def _write(self, rows: DataFrame, path: str, mode: str = "static") -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("bucket").parquet(path)

    def create(self, rows: DataFrame, distinct: bool = False) -> None:
        """Write the table anew, with ``distinct`` only one row of each key.

        One shuffle cuts the order of buckets and keys into even ranges, so that a
        bucket has few files, a large one is written by several tasks, and copies meet.
        """
        ranges = self._dealt(rows).repartitionByRange("bucket", *self.keys)
        if distinct:
            ranges = first_rows(ranges, Window.partitionBy("bucket", *self.keys).orderBy(*self.keys))
        self._write(ranges, self.path)
        self._note(None, True)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("bucket")

    def _note(self, name: str | None, done: bool) -> None:
        row = self.spark.createDataFrame([(name, done)], _MERGES).coalesce(1)
        row.write.mode("append").parquet(f"{self.path}/_merges")

    def _merges(self) -> DataFrame:
        return self.spark.read.schema(_MERGES).parquet(f"{self.path}/_merges")

    def _replace(self, name: str) -> None:
        self._write(self.spark.read.parquet(f"{self.path}/_new-{name}"), self.path, "dynamic")
        self._note(name, True)

    def recover(self) -> None:
        """Finish a merge that stopped while it replaced buckets."""
        for row in self._merges().where("name IS NOT NULL").groupBy("name").agg(F.max("done").alias("done")).where("NOT done").collect():
            self._replace(row["name"])

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets of ``changes`` by ``combine(their rows, changes)``; returns their numbers.

        ``combine`` keeps rows in their bucket, never empties one, and leaves rows
        as they are whose keys are not in ``changes``.  It is given few of those.
        The others are read from their bucket and written to it without a shuffle,
        but for every 16th merge, which brings the files of each bucket together.
        """
        self.recover()
        changes = materialize(changes, "bucket-changes")
        touched = sorted(row["bucket"] for row in self._dealt(changes).select("bucket").distinct().collect())
        if touched:
            current = self.spark.read.parquet(self.path).where(F.col("bucket").isin(touched)).drop("bucket")
            name = uuid.uuid4().hex
            marked = mark_known(current, changes, self.keys)
            # The hint brings a bucket together, but cuts a large one into several tasks.
            changed = self._dealt(combine(marked.where("_known").drop("_known"), changes)).hint("rebalance", "bucket")
            rows = changed.unionByName(self._dealt(marked.where("NOT _known").drop("_known")))
            if self._merges().where("done").count() % _TIDY == 0:
                rows = rows.hint("rebalance", "bucket")
            self._write(rows, f"{self.path}/_new-{name}")
            self._note(name, False)
            self._replace(name)
        return touched

    def upsert(self, changes: DataFrame) -> list[int]:
        """Put ``changes`` in the place of the rows with the same keys, none of which may be null."""
        return self.merge(changes, lambda current, new: current.join(new, self.keys, "left_anti").unionByName(new))
