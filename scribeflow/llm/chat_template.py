"""Renders conversations in a chat template that can be read back exactly.

A turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``
with a line break. Each rendered turn is parsed again and compared with its
source; if a role or text holds something the parser takes for markup, it is
escaped (one more bar in each control string) until both agree. The loss mask
covers the texts of assistant turns.

Turns are ordered by number, then role and text. A conversation is streamed in
that order and never held whole, so one with very many turns needs no more
memory. Null roles and texts are empty; repeated turns are all kept.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|break|>"
_CONTROL = re.compile(r"<(\|+)(im_start|im_end|break)\|>")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escaped(text: str) -> str:
    return _CONTROL.sub(lambda m: f"<|{m[1]}{m[2]}|>", text)


def unescaped(text: str) -> str:
    def plain(m: re.Match) -> str:
        return m[0].replace("||", "|", 1) if len(m[1]) > 1 else "\n" if m[0] == BREAK else m[0]

    return _CONTROL.sub(plain, text)


def parse(rendered: str) -> list[tuple[str, str, int, int]] | None:
    """The turns of a rendered text with the position of each one's text in it, or None if it is not well formed."""
    turns, at = [], 0
    while at < len(rendered):
        m = _TURN.match(rendered, at)
        if not m or START in m[1] or START in m[2] or END in m[1]:
            return None
        turns.append((unescaped(m[1]), unescaped(m[2]), *m.span(2)))
        at = m.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn, escaped only where reading it back would differ."""
    for shown_role, shown_text in (
        (role, text),
        (role, escaped(text)),
        (escaped(role).replace("\n", BREAK), escaped(text)),
    ):
        rendered = f"{START}{shown_role}\n{shown_text}{END}\n"
        turns = parse(rendered)
        if turns and [t[:2] for t in turns] == [(role, text)]:
            return rendered
    raise ValueError("a turn cannot be rendered reversibly")


def _in_order(df: DataFrame, *order: str) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, its ``part`` in the conversation, the ``formatted`` text and the loss mask (``loss_start``, ``loss_end``).

    A conversation's text is its parts laid end to end. ``turns`` has
    ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    source = _in_order(turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *texts), "turn", "role", "text")

    def run(batches):
        current, part = object(), 0
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                part = part + 1 if conv == current else 0
                current = conv
                rendered = render(role, text)
                _, _, start, end = parse(rendered)[0]
                out.append((conv, part, rendered, *((start, end) if role == "assistant" else (0, 0))))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            names = ["conv_id", "part", "formatted", "loss_start", "loss_end"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return source.mapInArrow(run, "conv_id long, part long, formatted string, loss_start long, loss_end long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation what its formatted parts say: turns and text under the loss mask, as counts and digests."""

    def run(batches):
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, state = None, None

        def done() -> list:
            n, turns, chars, loss, length = state
            return [current, n, turns.hexdigest(), chars, loss.hexdigest(), length]

        for batch in batches:
            out = []
            for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if state is None or conv != current:
                    out += [done()] if state else []
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                learned = unescaped(text[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(done(), kinds, strict=True)], names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _in_order(formatted, "part").mapInArrow(run, schema)
