"""Explicit schemas and readers for the gateway's log tables.

Every table is read with a fixed schema (no inference), so a scan only reads
the columns a query selects and a changed file layout fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_TYPES = {"string": StringType(), "long": LongType(), "int": IntegerType(), "boolean": BooleanType(), "timestamp": TimestampType()}


def columns(listed: str) -> StructType:
    """A schema from text like ``"request_id long, stage string"``; needs no session."""
    return _schema(*((name, _TYPES[kind]) for name, kind in map(str.split, listed.split(","))))


REQUESTS = _schema(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("authorization", StringType()),
    ("file_name", StringType()),
    ("audio_url", StringType()),
    ("model", StringType()),
    ("language", StringType()),
    ("prompt", StringType()),
    ("response_format", StringType()),
    ("temperature", DoubleType()),
)

AUDIO_FILES = _schema(
    ("path", StringType()),
    ("modification_time", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

UPLOADS = _schema(
    ("upload_id", LongType()),
    ("request_id", LongType()),
    ("file_name", StringType()),
    ("size_bytes", LongType()),
    ("upload_url", StringType()),
    ("upload_error", StringType()),
    ("finished_at", TimestampType()),
)

SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("request_id", LongType()),
    ("submitted_at", TimestampType()),
    ("transcript_id", StringType()),
    ("submit_error", StringType()),
)

POLLS = _schema(
    ("transcript_id", StringType()),
    ("polled_at", TimestampType()),
    ("status", StringType()),
    ("error", StringType()),
    ("poll_error", StringType()),
    ("received_at", TimestampType()),
)

RESPONSES = _schema(
    ("transcript_id", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "transcription_requests": REQUESTS,
    "audio_files": AUDIO_FILES,
    "audio_uploads": UPLOADS,
    "job_submissions": SUBMISSIONS,
    "status_polls": POLLS,
    "transcript_responses": RESPONSES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one log table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The six gateway logs under one folder, read lazily with fixed schemas.

    Each table is read once per instance: a job that uses a log in several
    branches shares one DataFrame, so the folder is listed once (a large log
    has many files, and listing them is driver work).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    @property
    def requests(self) -> DataFrame:
        return self._read("transcription_requests")

    @property
    def audio_files(self) -> DataFrame:
        return self._read("audio_files")

    @property
    def uploads(self) -> DataFrame:
        return self._read("audio_uploads")

    @property
    def submissions(self) -> DataFrame:
        return self._read("job_submissions")

    @property
    def polls(self) -> DataFrame:
        return self._read("status_polls")

    @property
    def responses(self) -> DataFrame:
        return self._read("transcript_responses")
