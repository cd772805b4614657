"""Single rules on rows worked out by hand, and results that are empty or one-sided."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from scribeflow.functions.prompt import cut_flag, diarization_match
from scribeflow.plans import outcomes, requests, transcripts
from scribeflow.tables import read_table

NOON = dt.datetime(2026, 3, 2, 12)


def test_flags_are_cut_from_prompts(spark):
    cases = {
        "speaker_labels=true": None,
        "speaker_labels=true acme corp": "acme corp",
        "acme SPEAKER_LABELS=TRUE corp": "acme  corp",
        "acme, corp": "acme, corp",
    }
    df = spark.createDataFrame([(p,) for p in cases], "p string")
    got = {r.p: r.c for r in df.select("p", cut_flag(F.col("p"), diarization_match(F.col("p"))).alias("c")).collect()}
    assert got == cases


@pytest.fixture()
def folder(spark, sf001, tmp_path):
    """Writes a folder of tables with made-up requests; the other logs are empty."""

    def write(prompts=(), authorization="Bearer k", bodies=()):
        rows = [(k, NOON, authorization, None, "https://h/a.mp3", "best", "en", p, "json", 0.0) for k, p in enumerate(prompts)]
        made = {"transcription_requests": rows, "transcript_responses": [(f"t{k}", NOON, b) for k, b in enumerate(bodies)]}
        for name in ("transcription_requests", "audio_uploads", "job_submissions", "status_polls", "transcript_responses"):
            schema = read_table(spark, sf001, name).schema
            spark.createDataFrame(made.get(name, []), schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_config_wins_over_defaults(spark, folder):
    prompt = '{"punctuate": false, "language_code": null, "topic": "x"}'
    (row,) = requests.merged_params(spark, folder([prompt])).collect()
    assert json.loads(row.params) == {
        "audio_url": "https://h/a.mp3",
        "speech_model": "best",
        "speaker_labels": False,
        "punctuate": False,
        "format_text": True,
        "topic": "x",
    }


@pytest.mark.parametrize("prompt", ['{"x":1e400}', '{"x":{"y":[-1e999]}}', '{"x":1' + "0" * 400 + ".0}"])
def test_numbers_beyond_a_double_fail_the_request(spark, folder, prompt):
    (row,) = requests.prepare_requests(spark, folder([prompt])).collect()
    assert (row.http_status, row.error_code, row.payload) == (500, "transcription_failed", None)


def test_all_accepted_or_all_rejected(spark, folder):
    assert [r.sink for r in requests.split_outcomes(spark, folder(["a", "b"])).collect()] == ["payload"] * 2
    rejected = requests.prepare_requests(spark, folder(["a", "b"], authorization=None)).collect()
    assert [r.http_status for r in rejected] == [401, 401]


def test_segments_by_hand_and_none_at_all(spark, folder):
    body = {"status": "completed", "text": "hi", "utterances": [{"start": 1500, "end": 2750, "text": "hi"}]}
    (row,) = transcripts.transcript_segments(spark, folder(bodies=[json.dumps(body)])).collect()
    assert (row.segment_id, row.seek, row.start_s, row.end_s, row.text, row.speaker, row.source) == (0, 1500, 1.5, 2.75, "hi", "Unknown", "utterances")
    nothing = folder(bodies=["<html>", None])
    assert transcripts.transcript_segments(spark, nothing).count() == 0
    assert outcomes.render_results(spark, nothing).count() == 0


def test_a_day_that_becomes_empty(spark, folder, tmp_path):
    out, day = f"{tmp_path}/days", NOON.date()
    assert outcomes.backfill_day_to(spark, folder(["a"]), day, out).count() == 1
    assert outcomes.backfill_day_to(spark, folder([]), day, out).count() == 0


def test_building_a_query_starts_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("plan-only", "")
    requests.validate_requests(spark, sf001)
    transcripts.transcript_envelope(spark, sf001)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(started) == []
