"""Session settings and shared scratch space.

Intermediate tables and streaming progress go under the folder the cluster
names in ``spark.checkpoint.dir``; that folder must be on shared storage so
any executor can read what another wrote, and so a lost executor's work can
be recomputed from a written table instead of from the whole lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/casestar/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the shared folder.

    One job computes and writes the rows (``DataFrame.checkpoint`` would
    compute them twice, once to count and once to save), and the read-back
    plan starts from the written files, so a lost executor only costs
    re-reading them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
