"""Where jobs write their tables, state and stream checkpoints.

The root is the cluster's shared checkpoint folder (``spark.checkpoint.dir``,
or the SparkContext checkpoint dir). Only when neither is set does a job fall
back to a folder under the SQL warehouse, which a cluster configures as shared
storage too. Each run takes a fresh, uniquely named folder below the root, so
concurrent or repeated runs never clobber each other; callers that need a
stable location (upserts, restartable streams) pass their own path instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_scribeflow_work"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of ``purpose``."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def balanced_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rows grouped by the output's partition columns before a partitioned write.

    Written straight out of a hash-partitioned stage, every task would write a
    file into every output partition (tasks x values small files). The
    ``rebalance`` hint shuffles rows by those columns and lets adaptive
    execution split an oversized value into several tasks and merge small
    ones, so each output partition gets a few files of the advisory size.
    """
    return df.hint("rebalance", *partition_columns)
