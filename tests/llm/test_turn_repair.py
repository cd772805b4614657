"""Conversation repair against a search over all edits, on made-up turns."""

import functools
import hashlib
import random
import re

from pyspark.sql import functions as F

from scribeflow.llm import turn_repair
from scribeflow.llm.turn_repair import Grammar

WORTHLESS = 10**9


def cheapest(turns):
    """Cost and audit of the cheapest edits; ``turns`` holds (initial, must go, breaks off)."""

    @functools.cache
    def rest(at, made):
        options = [(0, "")] if at == len(turns) and re.fullmatch("(s?(ua)+)?", made) else []
        # More insertions than turns, and a pair, are never needed.
        for role in "ua" if len(made) < 2 * at + 3 else "":
            if re.fullmatch("(s?(ua)*u?)?", made + role):
                cost, audit = rest(at, made + role)
                options.append((cost + 2, "I" + audit))
        if at < len(turns):
            initial, gone, broken = turns[at]
            cost, audit = rest(at + 1, made)
            options.append((cost + 3, "D" + audit))
            for role in set("sua") if not gone else ():
                if re.fullmatch("(s?(ua)*u?)?", made + role) and (role == initial or role != "s"):
                    cost, audit = rest(at + 1, made + role)
                    options.append((cost + broken + 2 * (role != initial), ("K" if role == initial else "R") + audit))
        return min(options, default=(WORTHLESS, ""))

    return rest(0, "")


def test_matrices_find_the_cheapest_edits():
    dice = random.Random(5)
    runs = list({bytes(dice.choice((4, 8, 4, 8, 0, 12, 7, 11, 5, 6, 3, 15)) for _ in range(dice.randint(1, 6))) for _ in range(400)})
    grammar = Grammar()
    found = grammar.judge(runs[:200]) + grammar.judge(runs[200:])
    for run, (*_, cost, audit) in zip(runs, found, strict=True):
        turns = tuple(("sua?"[s // 4], s % 4 in (1, 2), s % 4 == 3) for s in run)
        assert (cost, audit) == cheapest(turns), run


def test_rules_are_shared_and_long_runs_stay_cheap():
    grammar = Grammar()
    runs = [b"\x04\x08" * 100_000, b"\x04\x08" * 3, b"\x04" * 5001]
    (*_, cost, audit), small, same = grammar.judge(runs)
    assert cost == 0 and audit == "K" * 200_000 and small[4] == 0
    # Every second user turn becomes the assistant's, and the last one gets an answer.
    assert same[4] == 5002 and len(same[5]) == 5002
    assert len(grammar.values) < 200


def brute_report(rows):
    """The whole report of one conversation from (turn, role, text) rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        said = re.findall("[^\x20\x09-\x0d]", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, *_ in rows if t is not None}
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest(tuple((r[1][:1], f in ("blank", "duplicate"), f == "truncated") for r, f in zip(rows, faults, strict=True)))
    made, left = [], list(rows)
    for edit in audit:
        due = "assistant" if made and made[-1][0][:1] == "u" else "user"
        turn = left.pop(0)[1:] if edit != "I" else None
        if edit != "D":
            made.append(turn if edit == "K" else (due, turn[1] if turn else ""))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), made


def test_report_and_repair(spark):
    dice = random.Random(9)
    texts = [None, "", " \t", "Fine.", "Fine. ", "Broken", "é!\n", "Why?"]
    rows = {c: [(dice.choice((None, *range(9))), dice.choice(("user", "assistant", "user", "assistant", "system", "tool", None)), dice.choice(texts)) for _ in range(dice.randint(1, 6))] for c in range(60)}
    flat = [(c, *r, "clash") for c, rs in rows.items() for r in rs]
    turns = spark.createDataFrame(flat, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    known = turns.select("conv_id").union(spark.range(1000, 1001).toDF("conv_id"))
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(turns, known).collect()}
    want = {c: brute_report(rs) for c, rs in rows.items()}
    assert got.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: w[0] for c, w in want.items()}
    repaired = turn_repair.repair(turns, turn_repair.find_faults(turns)).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.role, r.text) for r in repaired] == [(c, *t) for c, w in want.items() for t in w[1]]


def test_long_conversation_is_split_and_joined(spark):
    turns = spark.range(3000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"),
    )
    found = turn_repair.find_faults(turns.where("turn != 7")).first()
    assert (found.gaps, found.illegal, found.cost, len(found.audit)) == (1, 1, 2, 3000)
    assert turn_repair.find_faults(turns.where("turn < 0")).count() == 0
