"""Source jobs over the audio inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.audio import manifest
from ..tables import Tables


def audio_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox files as request candidates with name, size and declared format."""
    return manifest(Tables(spark, data_dir).audio_files)


# The manifest as plain SQL over the inbox table (DuckDB dialect), to check the job.
AUDIO_MANIFEST_SQL = """
WITH f AS (SELECT path, length, regexp_extract(path, '[^/]*$') AS file_name FROM audio_files)
SELECT path, file_name, length AS size_bytes,
       CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) END AS extension,
       COALESCE(CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) END
                IN ('wav', 'mp3', 'm4a', 'flac', 'ogg', 'aac', 'wma'), false) AS supported
FROM f
"""
