"""Continuous segment table: job bodies stream in, segments are upserted per transcript.

Each micro-batch (1) quarantines bodies that are not one JSON object, (2)
merges its latest completed body per transcript into a versioned ``latest``
table (newest fetch wins, ties by body text), and (3) rebuilds segments only for
the transcripts whose stored body changed, carrying every other transcript's
segments over unchanged. Version ``k+1`` is always derived from the newest
version at or below ``k``, so a replayed batch rewrites the same version with
the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..operators import transcripts as T
from ..tables import RESPONSES
from .common import SHUFFLE_PARTITIONS, committed_versions, file_stream, shuffle_partitions, stored_bytes, write_batch

#: Bytes of bodies that one task of a merge should take.
MERGE_BYTES = 64 << 20

LATEST = StructType(
    [
        StructField("transcript_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

SEGMENTS = StructType(
    [
        StructField("transcript_id", StringType()),
        StructField("segment_id", IntegerType()),
        StructField("seek", LongType()),
        StructField("start_s", DoubleType()),
        StructField("end_s", DoubleType()),
        StructField("text", StringType()),
        StructField("speaker", StringType()),
        StructField("source", StringType()),
    ]
)


def _version_at_most(spark: SparkSession, table_dir: str, limit: int) -> int | None:
    versions = [v for v in committed_versions(spark, table_dir) if v <= limit]
    return versions[-1] if versions else None


def _read_version(spark: SparkSession, table_dir: str, version: int | None, schema: StructType) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/v={version}")


def merge_partitions(spark: SparkSession, parsed: DataFrame, latest_dir: str, base: int | None) -> int:
    """Partitions for a merge, so that no task's share grows with the batch or the stored bodies."""
    arriving = parsed.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    stored = 0 if base is None else stored_bytes(spark, f"{latest_dir}/v={base}")
    # An arriving body travels as text and parsed.
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), math.ceil((2 * arriving + stored) / MERGE_BYTES))


def merge_segment_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Fold one micro-batch of fetches into the body store and the segment table.

    The batch's bodies are parsed once and kept (memory, spilling to disk) for
    the three writes that read them: quarantine, latest bodies, segments of the
    transcripts whose stored body changed.
    """
    parsed = T.parse_bodies(batch).persist()
    try:
        bad = parsed.select("transcript_id", "fetched_at", "body", T.body_problem(parsed).alias("reason"))
        write_batch(bad.where(F.col("reason").isNotNull()), f"{store_dir}/quarantine", batch_id)

        latest_dir, segments_dir = f"{store_dir}/latest", f"{store_dir}/segments"
        base = _version_at_most(spark, latest_dir, batch_id)
        old_latest = _read_version(spark, latest_dir, base, LATEST)
        old_segments = _read_version(spark, segments_dir, _version_at_most(spark, segments_dir, batch_id), SEGMENTS)

        with shuffle_partitions(spark, merge_partitions(spark, parsed, latest_dir, base)):
            candidates = T.latest_object_bodies(parsed, completed_only=True)
            newest = F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "body"))
            merged = (
                old_latest.unionByName(candidates.select("transcript_id", "fetched_at", "body"))
                .groupBy("transcript_id")
                .agg(newest.alias("n"))
                .select("transcript_id", F.col("n.fetched_at").alias("fetched_at"), F.col("n.body").alias("body"))
            )
            merged.write.mode("overwrite").parquet(f"{latest_dir}/v={batch_id + 1}")
            stored = spark.read.schema(LATEST).parquet(f"{latest_dir}/v={batch_id + 1}")

            changed = candidates.join(stored, ["transcript_id", "fetched_at", "body"]).select(
                "transcript_id", "fetched_at", "body", "v", F.lit(1).alias("fetches")
            )
            new_segments = T.flat_segments(T.envelope(changed)).select(*[f.name for f in SEGMENTS.fields])
            kept = old_segments.join(changed.select("transcript_id"), "transcript_id", "left_anti")
            kept.unionByName(new_segments).write.mode("overwrite").parquet(f"{segments_dir}/v={batch_id + 1}")
    finally:
        parsed.unpersist()


def start_segment_stream(
    spark: SparkSession,
    responses_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    stream = file_stream(spark, responses_dir, RESPONSES, max_files_per_trigger=max_files_per_trigger)
    # The batch's session is the query's own, so its settings are too.
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_segment_batch(batch.sparkSession, batch, batch_id, store_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    versions = committed_versions(spark, f"{store_dir}/segments")
    return _read_version(spark, f"{store_dir}/segments", versions[-1] if versions else None, SEGMENTS)
