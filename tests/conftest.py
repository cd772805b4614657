import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="scribeflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("scribeflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def rule_results(spark):
    """Fills the single rules' results that the brute-force models build on."""
    import json

    import brute
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from scribeflow.functions.prompt import cut_flag, diarization_match
    from scribeflow.plans import requests, transcripts

    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root(), name)
        rows = {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("transcription_requests", "transcript_responses")}
        prompts = requests.read_requests(spark, folder).select("prompt").where("prompt is not null").distinct()
        for r in prompts.select("prompt", cut_flag(F.col("prompt"), diarization_match(F.col("prompt"))).alias("c")).collect():
            brute.CLEANED[r.prompt] = r.c
        params = {r.request_id: json.loads(r.params) for r in requests.merged_params(spark, folder).collect()}
        for r in rows["transcription_requests"]:
            if r["request_id"] in params:
                brute.MERGED[brute.key(r)] = params[r["request_id"]]
        found = {}
        for s in transcripts.transcript_segments(spark, folder).orderBy("transcript_id", "segment_id").collect():
            fixed = {"tokens": [], "temperature": 0.0, "avg_logprob": 0.0, "compression_ratio": 1.0, "no_speech_prob": 0.0}
            said = {"speaker": s.speaker} if s.source == "utterances" else {}
            segment = {"id": s.segment_id, "seek": s.seek, "start": s.start_s, "end": s.end_s, "text": s.text, **said, **fixed}
            found.setdefault(s.transcript_id, []).append(segment)
        for tid, body in brute.latest_completed(rows["transcript_responses"]).items():
            brute.SEGMENTS[brute.key(body)] = brute.envelope(body)[3], found.get(tid, [])
