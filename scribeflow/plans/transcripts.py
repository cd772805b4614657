"""Transcript-side jobs: parsing job bodies into the client format and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import transcripts as T
from ..storage import balanced_for_write, fresh_dir
from ..tables import Tables


def parsed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.parse_bodies(Tables(spark, data_dir).responses)


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope columns per transcript from its latest completed object body."""
    latest = T.latest_object_bodies(parsed_bodies(spark, data_dir), completed_only=True)
    return T.envelope(latest)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed top-level fields of every fetched body, absent kept apart from null."""
    return T.read_responses(parsed_bodies(spark, data_dir))


def response_body_check_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every unusable body row, with the first failing reason, to a quarantine table."""
    parsed = parsed_bodies(spark, data_dir)
    bad = parsed.select("transcript_id", "fetched_at", "body", T.body_problem(parsed).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    bad.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select("transcript_id", "fetched_at", "reason")


def response_body_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_body_check_to(spark, data_dir, fresh_dir(spark, "response_quarantine"))


def transcript_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes(spark, data_dir).select(
        "transcript_id", "text", "task", "language", "duration", "source", "failed"
    )


def _segment_constants():
    return [
        F.lit(T.SEGMENT_TEMPERATURE).alias("temperature"),
        F.lit(T.SEGMENT_AVG_LOGPROB).alias("avg_logprob"),
        F.lit(T.SEGMENT_COMPRESSION_RATIO).alias("compression_ratio"),
        F.lit(T.SEGMENT_NO_SPEECH_PROB).alias("no_speech_prob"),
    ]


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.flat_segments(envelopes(spark, data_dir))


def utterance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    df = segments(spark, data_dir).where(F.col("source") == "utterances")
    return df.select(
        "transcript_id", "segment_id", "seek", "start_s", "end_s", "text", "speaker", *_segment_constants()
    )


def word_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    df = segments(spark, data_dir).where(F.col("source") == "words")
    return df.select("transcript_id", "segment_id", "seek", "start_s", "end_s", "text", *_segment_constants())


SEGMENT_COLUMNS = ["transcript_id", "segment_id", "seek", "start_s", "end_s", "text", "speaker", "source"]


def write_segments(segs: DataFrame, out_dir: str) -> DataFrame:
    """Write the flat segment table partitioned by UTC fetch date; returns it as written, with no rows if there are none."""
    from ..functions.timefmt import utc_date

    dated = segs.select(*SEGMENT_COLUMNS, utc_date(F.col("fetched_at")).alias("fetch_date"))
    balanced_for_write(dated, "fetch_date").write.mode("overwrite").partitionBy("fetch_date").parquet(out_dir)
    return segs.sparkSession.read.schema(dated.schema).parquet(out_dir)


def transcript_segments_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return write_segments(segments(spark, data_dir), out_dir).select(*SEGMENT_COLUMNS)


def transcript_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcript_segments_to(spark, data_dir, fresh_dir(spark, "transcript_segments"))


def speaker_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spoken seconds and segment count per transcript and speaker."""
    utts = segments(spark, data_dir).where(F.col("source") == "utterances")
    agg = utts.groupBy("transcript_id", "speaker").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum(F.col("end_s") - F.col("start_s")).alias("seconds"),
        F.min("start_s").alias("first_s"),
    )
    total = F.sum("seconds").over(Window.partitionBy("transcript_id"))
    return agg.select(
        "transcript_id",
        "speaker",
        "segments",
        "seconds",
        "first_s",
        F.when(total != 0, F.col("seconds") / total).alias("share"),
    )


def transcript_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.transcript_stats(envelopes(spark, data_dir))


def segment_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments that run backwards, overlap the previous one or exceed the audio."""
    df = segments(spark, data_dir)
    backwards = F.col("end_s") < F.col("start_s")
    overlap = F.coalesce(F.col("start_s") < F.col("prev_end_s"), F.lit(False))
    beyond = F.coalesce(F.col("end_s") > F.col("duration"), F.lit(False))
    return df.select(
        "transcript_id",
        "segment_id",
        backwards.alias("backwards"),
        overlap.alias("overlap"),
        beyond.alias("beyond"),
    ).where(F.col("backwards") | F.col("overlap") | F.col("beyond"))
