"""Merges of the segment table take more partitions as their bodies grow. All rows are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from scribeflow.streaming import transcripts
from scribeflow.tables import RESPONSES


def test_partitions_follow_the_bodies(spark, scratch, monkeypatch):
    monkeypatch.setattr(transcripts, "MERGE_BYTES", 1000)
    time = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    partitions = transcripts.merge_partitions

    def seen(*args):
        found.append(partitions(*args))
        return found[-1]

    found = []
    monkeypatch.setattr(transcripts, "merge_partitions", seen)
    for batch in range(2):
        said = [{"text": f"word {i}", "start": i, "end": i + 1} for i in range(20)]
        rows = [(f"t{i}", time, json.dumps({"id": f"t{i}", "status": "completed", "words": said})) for i in range(20 * batch, 20 * batch + 20)]
        transcripts.merge_segment_batch(spark, spark.createDataFrame(rows, RESPONSES), batch, scratch)
    size = sum(len(r[2]) for r in rows)
    assert found[0] >= 2 * size // 1100 > int(configured) and found[1] > found[0]
    assert spark.conf.get("spark.sql.shuffle.partitions") == configured
    table = transcripts.read_segments(spark, scratch)
    assert table.count() == 800 and table.agg(F.count_distinct("transcript_id")).first()[0] == 40
