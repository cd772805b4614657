"""Open requests, delivered files, boosted words and erasure, by hand-made rows and brute force."""

import json
import os
import random
import re
import time
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from scribeflow.plans import capacity, erasure, outcomes, requests, transcripts, vocabulary
from scribeflow.tables import SCHEMAS, read_table

HOUR = 3_600_000_000


def test_open_requests_equal_a_count_at_every_instant(spark):
    dice = random.Random(4)
    base = 493_000 * HOUR
    spans = []
    for _ in range(300):
        opened = base + dice.choice((dice.randrange(60 * HOUR), dice.randrange(60) * HOUR, 7 * HOUR + dice.randrange(5)))
        spans.append((opened, opened + dice.choice((1, 40_000_000, HOUR, 70 * HOUR, dice.randrange(1, HOUR)))))
    got = {r.h: (r.requests, r.peak) for r in capacity.open_per_hour(spark.createDataFrame(spans, "opened long, closed long")).select((F.unix_micros("hour") / HOUR).cast("long").alias("h"), "requests", "peak").collect()}
    want = {}
    for h in range(min(a for a, _ in spans) // HOUR, max(b for _, b in spans) // HOUR + 1):
        inside = [(a, b) for a, b in spans if a < (h + 1) * HOUR and b > h * HOUR]
        if inside:
            instants = {max(a, h * HOUR) for a, _ in inside}
            want[h] = len(inside), max(sum(a <= t < b for a, b in inside) for t in instants)
    assert got == want
    assert capacity.open_per_hour(spark.createDataFrame([], "opened long, closed long")).count() == 0


def words_by_hand(text):
    pieces = re.split("[\\s\x1c-\x1f\x85\xa0]+", text.lower())

    def inner(piece):
        kept = [i for i, c in enumerate(piece) if unicodedata.category(c)[0] in "LMN"]
        return piece[kept[0] : kept[-1] + 1] if kept else ""

    return [w for w in map(inner, pieces) if w]


def test_boosted_words_by_hand(spark, odd):
    payloads = {r.request_id: r.word_boost for r in requests.typed_payload(spark, odd).collect()}
    envelopes = {r.transcript_id: r.text for r in transcripts.transcript_envelope(spark, odd).collect()}
    jobs = {r.request_id: r.transcript_id for r in outcomes.finalize_jobs(spark, odd).collect()}
    done = [r.request_id for r in outcomes.request_outcomes(spark, odd).where("stage = 'done'").collect()]
    asked, heard = defaultdict(int), defaultdict(int)
    for k in done:
        text = f" {' '.join(words_by_hand(envelopes[jobs[k]] or ''))} "
        for phrase in {" ".join(words_by_hand(e)) for e in payloads[k] or []} - {""}:
            asked[phrase] += 1
            heard[phrase] += f" {phrase} " in text
    got = {r.phrase: (r.requests, r.heard, r.share) for r in vocabulary.boost_word_hits(spark, odd).collect()}
    assert got == {p: (n, heard[p], heard[p] / n) for p, n in asked.items()} and sum(heard.values()) > 0


def test_phrases_match_whole_words_in_a_row(spark):
    rows = [("“L'été,” dit-il: New   YORK\ncity!", ["l'été", "dit", "new york city", "york new", "dit-il new", "city x y z a b c"])]
    df = spark.createDataFrame(rows, "text string, phrases array<string>")
    found = df.select(vocabulary.heard_phrases(F.col("phrases"), vocabulary.spoken_words(F.col("text")))).first()[0]
    assert sorted(found) == ["dit-il new", "l'été", "new york city"]


def test_a_second_erasure_finds_nothing(spark, odd, scratch):
    # A key of the sample tables, which are invented.
    header = read_table(spark, odd, "transcription_requests").where("authorization LIKE 'Bearer k%' OR authorization LIKE 'Bearer s%'").first()[2]
    key = header.removeprefix("Bearer ")
    first = {r.table_name: r for r in erasure.erase_client_to(spark, odd, f"{scratch}/once", key).collect()}
    assert first["transcription_requests"].erased > 0
    for name in erasure.ERASED_TABLES:
        assert first[name].erased + first[name].kept == read_table(spark, odd, name).count()
        assert read_table(spark, f"{scratch}/once", name).schema == SCHEMAS[name]
        assert read_table(spark, f"{scratch}/once", name).exceptAll(read_table(spark, odd, name)).count() == 0
    assert [r.erased for r in erasure.erase_client_to(spark, f"{scratch}/once", f"{scratch}/twice", key).collect()] == [0] * 5
    assert [r.erased for r in erasure.erase_client_to(spark, odd, f"{scratch}/none", "no such key").collect()] == [0] * 5
    for folder, _, files in os.walk(f"{scratch}/once"):
        assert not [f for f in files if key in f], folder
