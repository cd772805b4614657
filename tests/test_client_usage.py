"""The usage ledger against the logs and the final answers it sums up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from datetime import timezone

import pytest

from scribeflow.plans import outcomes
from scribeflow.tables import Tables


def _client(header: str | None) -> str | None:
    key = (header or "").removeprefix("Bearer ")
    return hashlib.sha256(key.encode()).hexdigest() if key else None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_client_usage(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    answers = {r.request_id: r for r in outcomes.request_outcomes(spark, folder).collect()}
    durations = {
        r.request_id: r.duration or 0
        for r in outcomes.finalized(spark, folder)
        .where("ok")
        .join(outcomes.envelopes(spark, folder), "transcript_id")
        .select("request_id", "duration")
        .collect()
    }
    counts, audio = Counter(), Counter()
    for r in Tables(spark, folder).requests.collect():
        day = r.received_at.astimezone(timezone.utc).date() if r.received_at else None
        stage = answers[r.request_id].stage
        group = (day, _client(r.authorization))
        counts[*group, "failed" if stage == "broken" else stage] += 1
        audio[group] += durations[r.request_id] if stage == "done" else 0
    rows = outcomes.client_usage(spark, folder).collect()
    assert {(r.day, r.client): r.audio_s for r in rows} == pytest.approx(dict(audio))
    stages = ("done", "failed", "rejected", "pending")
    assert {(r.day, r.client, s): r[s] for r in rows for s in stages if r[s]} == dict(counts)
    assert all(r.requests == sum(r[s] for s in stages) for r in rows)
