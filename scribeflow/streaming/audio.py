"""Audio inbox as a stream: new files become request candidates as they appear.

The binary-file source lists new files each trigger and records them in its
checkpoint, so a file seen before a restart is not listed again. Only path and
length are selected; the file bytes are never read. Each trigger has costs of its
own and the record of listed files is rewritten now and then, so a large inbox
should be taken in few large triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from ..sources.audio import MANIFEST_COLUMNS, manifest
from .common import MAX_FILE_AGE

#: Into how many tasks Spark splits the look-up of a trigger's files; by default nearly one for each file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

BINARY_FILE = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)


def start_audio_manifest_stream(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    # Read by the running stream, so it stays set; a session that names its own number keeps it.
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(inbox_dir).select("path", "length")
    # Spark reads some dozens of files a task; without this each such task would leave a file of its own.
    listed = manifest(files).coalesce(spark.sparkContext.defaultParallelism)
    writer = (
        listed.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*MANIFEST_COLUMNS)
