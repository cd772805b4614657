"""The recovery plan against its rule applied by hand to the results it builds on."""

from collections import Counter

import pytest

from scribeflow.plans import jobs, outcomes, recovery, requests, transcripts
from scribeflow.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_open_request_gets_its_action(spark, scratch, folder, request):
    data = request.getfixturevalue(folder)
    payloads = {r.request_id: r.payload for r in requests.prepare_requests(spark, data).collect() if r.payload is not None}
    latest = {r.request_id: r.transcript_id for r in jobs.latest_submission(spark, data).collect()}
    stored = {r.transcript_id: r.failed for r in transcripts.transcript_envelope(spark, data).collect()}
    finished = {r.transcript_id for r in read_table(spark, data, "status_polls").collect() if r.poll_error is None and r.status == "completed"}
    want = {}
    for r in outcomes.request_outcomes(spark, data).collect():
        if r.request_id in payloads and r.stage in ("failed", "pending"):
            job = latest.get(r.request_id)
            if stored.get(job) is False:
                want[r.request_id] = (r.http_status, "recover", job, None)
            elif job not in stored and job in finished:
                want[r.request_id] = (r.http_status, "refetch", job, None)
            elif r.http_status in (None, 408, 500):
                want[r.request_id] = (r.http_status, "resend", None, payloads[r.request_id])
            else:
                want[r.request_id] = (r.http_status, "give_up", None, None)
    for _ in range(2):
        got = recovery.recovery_plan_to(spark, data, f"{scratch}/plan").collect()
        assert len(got) == len(want) and {r.request_id: tuple(r)[1:] for r in got} == want
    resent = {r.request_id for r in spark.read.parquet(f"{scratch}/plan/resend").collect()}
    assert resent == {k for k, w in want.items() if w[1] == "resend"}
    assert len(Counter(w[1] for w in want.values())) >= 3
