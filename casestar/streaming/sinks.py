"""Batch-keyed Parquet outputs and helpers to run a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<n>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch outputs under ``root`` with their batch_id; empty when none."""
    try:
        return spark.read.parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        if schema is None:
            raise
        return spark.createDataFrame([], schema + ", batch_id INT")


def run_until_done(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    reused: bool = False,
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    ``reused`` says that ``process`` writes several outputs; the batch is then
    kept until all are written instead of being computed for each.
    """

    def process_kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_kept if reused else process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
