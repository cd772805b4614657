"""Shared pieces of the streaming jobs: file streams, replay-safe batch sinks and
versioned tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CHECKPOINTING = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def keyed_state_on_disk(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a state store.

    Some of these streams hold one state entry per request or job (exact
    de-duplication has no watermark to expire keys by). Spark's default store
    keeps every entry on the executor heap and snapshots it whole; RocksDB keeps
    it on local disk and, with changelog checkpointing, uploads only each
    batch's changes. A session that sets its own provider keeps it, but the job,
    request and answer streams need RocksDB. The
    provider is fixed in a query's checkpoint at its first start.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
        if spark.conf.get(CHANGELOG_CHECKPOINTING, None) is None:
            spark.conf.set(CHANGELOG_CHECKPOINTING, "true")


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def shuffle_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """What runs inside shuffles into ``number`` partitions."""
    configured = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, number)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, configured)


def state_partitions(spark: SparkSession) -> int:
    """Into how many partitions a query with Python state operators splits its state: two a core at most.

    In every trigger each of them starts a worker and opens its store, with or
    without rows. A query copies the session's settings when it starts, and its
    checkpoint keeps the number it was first started with.
    """
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), 2 * spark.sparkContext.defaultParallelism)


#: By default a file source skips files a week older than the newest one.
MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file-source stream with a fixed schema. The source records every file it
    has taken in its checkpoint, so a restart never reads a file twice."""
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def batch_path(sink_dir: str, batch_id: int) -> str:
    return f"{sink_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, sink_dir: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to their own folder, replacing any earlier
    attempt of the same batch (replay-safe append)."""
    df.write.mode("overwrite").format(fmt).save(batch_path(sink_dir, batch_id))


def read_batches(spark: SparkSession, sink_dir: str, schema: StructType | None = None) -> DataFrame:
    """All rows appended to a batch sink (the ``batch_id`` column is kept)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", sink_dir).parquet(sink_dir)


def latest_per_key(df: DataFrame, key: str, order_col: str = "batch_id") -> DataFrame:
    """For update-style sinks: the row of each key from its latest batch."""
    cols = [c for c in df.columns if c not in (key, order_col)]
    latest = F.max_by(F.struct(*cols), F.col(order_col))
    return df.groupBy(key).agg(latest.alias("r")).select(key, *[F.col("r." + c).alias(c) for c in cols])


# --------------------------------------------------------------------------------------
# Versioned tables: each merge writes a complete new version; readers use the
# newest version whose write committed, so a stop mid-merge leaves the table
# as it was and the merge can simply run again.
# --------------------------------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def stored_bytes(spark: SparkSession, path: str) -> int:
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[2:]))
    return sorted(versions)


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The newest committed version, or an empty table with ``schema``."""
    version = current_version(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir.rstrip('/')}/v={version}")


def write_next(df: DataFrame, table_dir: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/v={version}")
