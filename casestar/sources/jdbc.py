"""Relational databases over JDBC: replace-writes and partitioned reads.

Connection settings (url, user, password, driver) come from the caller; the
library never reads credential files.  Reads split on a numeric column into
``num_partitions`` parallel range queries; writes use batched inserts from
every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_replace_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
) -> None:
    """Drop and recreate ``table`` (schema-qualified allowed) from ``df``."""
    (
        df.write.mode("overwrite")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table, split into range queries on ``partition_column`` when given."""
    props = dict(properties, fetchsize=str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
