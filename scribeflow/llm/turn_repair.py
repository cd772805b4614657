"""Finds faults in conversations and the cheapest edits that give them a proper structure.

A proper conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Turns may be kept (K, free), given the role that is due (R, 2)
or deleted (D, 3), and empty turns of the role that is due may be inserted (I, 2). A
blank turn or one seen before must go; a turn that breaks off costs 1 if it stays. Of
equally cheap audits (the edits' letters) the least in ASCII order wins.

A conversation is written as one symbol per turn: its role's initial and its fault.
What a run of symbols costs between two states of the structure is a min-plus matrix,
so a run's matrix is the product of its parts'. Frequent neighbours are replaced by
rules (Re-Pair), each rule's matrix is found once from its two parts, and all
conversations that hold the rule share it. Audits are ropes that share their parts too.

Turns go by number (nulls first), then role and text. A conversation of any length is
put in order by several tasks; one task holds at most its symbols, a byte per turn.
Null roles and texts count as one blank. Repeated rows are faults like others, an empty
table gives an empty result, and other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scribeflow import storage

ROLES = ["system", "user", "assistant"]
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
_SPACE = " \t\n\x0b\x0c\r"
_ORDER = ["turn", "role", "head", "digest"]
#: Rules that a task keeps for later batches.
_KEPT_RULES = 50_000

# States of the structure: nothing yet, after system, after user, after assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}


def _rope_less(a, b) -> bool:
    """Whether rope ``a`` reads less than ``b``. A rope is a string or a pair of ropes; parts that both share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y or x == y and isinstance(x, str):
            continue
        if isinstance(x, tuple) and (not isinstance(y, tuple) or x[0] >= y[0]):
            left += (x[2], x[1])
            right.append(y)
        elif isinstance(y, tuple):
            right += (y[2], y[1])
            left.append(x)
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            if len(x) > n:
                left.append(x[n:])
            if len(y) > n:
                right.append(y[n:])
    return bool(right)


def _joined(a, b):
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= 16:
        return a + b
    size = sum(len(x) if isinstance(x, str) else x[0] for x in (a, b))
    return (size, a, b)


def read_rope(rope) -> str:
    out, left = [], [rope]
    while left:
        x = left.pop()
        if isinstance(x, str):
            out.append(x)
        else:
            left += (x[2], x[1])
    return "".join(out)


def _better(new: tuple, old: tuple | None) -> bool:
    return old is None or new[0] < old[0] or new[0] == old[0] and _rope_less(new[1], old[1])


def _product(a: dict, b: dict) -> dict:
    """Min-plus product of two matrices, each a dict from (state before, state after) to (cost, audit)."""
    out: dict = {}
    for (i, k), (cost, audit) in a.items():
        for j in range(4):
            on = b.get((k, j))
            if on:
                best = out.get((i, j))
                if best is None or cost + on[0] <= best[0]:
                    new = cost + on[0], _joined(audit, on[1])
                    if _better(new, best):
                        out[i, j] = new
    return out


#: What inserting turns between two others does.
_INSERT = {(i, i): (0, "") for i in range(4)} | {
    (NOTHING, USER): (2, "I"), (NOTHING, ASSISTANT): (4, "II"), (SYSTEM, USER): (2, "I"),
    (SYSTEM, ASSISTANT): (4, "II"), (USER, ASSISTANT): (2, "I"), (ASSISTANT, USER): (2, "I"),
}


def _turn_matrix(role: int, fault: int) -> dict:
    """Edits of one turn (``role`` is its place in ``ROLES``, or 3), and of what is inserted after it."""
    edits = {(i, i): (3, "D") for i in range(4)}
    if fault in (FINE, TRUNCATED):
        extra = int(fault == TRUNCATED)
        for state, due in _DUE.items():
            edits[state, due] = (extra, "K") if role + 1 == due else (2 + extra, "R")
        if role == 0:
            edits[NOTHING, SYSTEM] = extra, "K"
    return _product(edits, _INSERT)


class Grammar:
    """Rules for runs of turns: matrix, fault counts, and what the run does at its ends."""

    def __init__(self) -> None:
        self.rules: dict[tuple[int, int], int] = {}
        self.values: list[tuple] = []
        for symbol in range(16):
            role, fault = divmod(symbol, 4)
            self.values.append((_turn_matrix(role, fault), *(int(fault == f) for f in (BLANK, DUPLICATE, TRUNCATED)), 0, role, role))

    def _both(self, a: tuple, b: tuple) -> tuple:
        illegal = int((a[6], b[5]) not in ((0, 1), (1, 2), (2, 1)))
        return (_product(a[0], b[0]), *(a[k] + b[k] for k in (1, 2, 3)), a[4] + b[4] + illegal, a[5], b[6])

    def compress(self, symbols: np.ndarray) -> np.ndarray:
        """Replaces frequent neighbours by rules until none is frequent; -1 separates runs."""
        symbols = symbols.astype(np.int64)
        while len(symbols) > 1:
            inside = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
            code = np.where(inside, symbols[:-1] << 32 | symbols[1:], -1)
            pairs, times = np.unique(code[inside], return_counts=True)
            if not len(pairs) or times.max() < max(2, len(symbols) // 1000):
                break
            pair = int(pairs[times.argmax()])
            at = np.flatnonzero(code == pair)
            if pair >> 32 == pair & 0xFFFFFFFF:
                # In a run of one symbol every other place begins a pair.
                new = np.concatenate([[True], np.diff(at) > 1])
                at = at[(at - at[new][np.cumsum(new) - 1]) % 2 == 0]
            symbols[at] = self.rule(pair >> 32, pair & 0xFFFFFFFF)
            symbols = np.delete(symbols, at + 1)
        return symbols

    def rule(self, left: int, right: int) -> int:
        if (left, right) not in self.rules:
            self.rules[left, right] = len(self.values)
            self.values.append(self._both(self.values[left], self.values[right]))
        return self.rules[left, right]

    def _run(self, symbols: list[int]) -> tuple:
        if len(symbols) == 1:
            return self.values[symbols[0]]
        half = len(symbols) // 2
        return self._both(self._run(symbols[:half]), self._run(symbols[half:]))

    def judge(self, runs: list[bytes]) -> list[tuple]:
        """Blank, duplicate, truncated and illegal counts, cost and audit of each run of symbols."""
        if len(self.values) > _KEPT_RULES:
            self.__init__()
        marked = np.frombuffer(b"\xff".join(runs), np.uint8).astype(np.int64)
        short = self.compress(np.where(marked == 255, -1, marked))
        ends = np.flatnonzero(short < 0)
        out = []
        for part in np.split(short, ends):
            run = self._run(part[part >= 0].tolist())
            matrix = _product(_INSERT, run[0])
            cost, audit = min((matrix[NOTHING, s][0], read_rope(matrix[NOTHING, s][1])) for s in (NOTHING, ASSISTANT))
            out.append((*run[1:5], cost, audit))
        return out


def _keyed(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    return plain.withColumn("head", F.left("text", F.lit(32))).withColumn("digest", F.xxhash64("role", "text"))


def _symbols(keyed: DataFrame) -> DataFrame:
    """Per conversation its ``symbols`` in order, and how many turn numbers are missing (``gaps``)."""
    said = F.rtrim("text", F.lit(_SPACE))
    initial = F.left("role", F.lit(1))
    role: Column = F.lit(3)
    for number, name in enumerate(ROLES):
        role = F.when(initial == name[0], number).otherwise(role)
    short = keyed.select(
        "conv_id", *_ORDER, role.alias("place"),
        F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(TRUNCATED).alias("fault"),
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    fault = F.when((F.col("fault") != BLANK) & seen, DUPLICATE).otherwise(F.col("fault"))
    coded = short.select("conv_id", *_ORDER, (F.col("place") * 4 + fault).cast("byte").alias("symbol"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not len(batch):
                continue
            conv = batch.column("conv_id").to_numpy()
            cut = np.concatenate([[0], np.flatnonzero(conv[1:] != conv[:-1]) + 1, [len(conv)]])
            data = batch.column("symbol").to_numpy().astype(np.uint8).tobytes()
            numbers = batch.column("turn")
            known = numbers.is_valid().to_numpy(zero_copy_only=False)
            turn = numbers.fill_null(0).to_numpy()
            new = known.copy()
            new[1:] &= ~known[:-1] | (turn[1:] != turn[:-1]) | (conv[1:] != conv[:-1])
            at = cut[:-1]
            # Nulls come first, so a piece's least number is its first known one.
            low = np.minimum(at + np.add.reduceat(~known, at), cut[1:] - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(conv[at]),
                    pa.array(piece + np.arange(len(at))),
                    pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(cut.astype(np.int32).tobytes()), pa.py_buffer(data)]),
                    pa.array(turn[low], pa.int64(), mask=~known[low]),
                    pa.array(turn[cut[1:] - 1], pa.int64(), mask=~known[low]),
                    pa.array(np.add.reduceat(new.astype(np.int64), at)),
                ],
                names=["conv_id", "piece", "symbols", "low", "high", "numbers"],
            )
            piece += len(at)

    ordered = coded.repartitionByRange("conv_id", *_ORDER).sortWithinPartitions("conv_id", *_ORDER)
    pieces = ordered.mapInArrow(run, "conv_id long, piece long, symbols binary, low long, high long, numbers long")
    whole = pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", F.hex("symbols").alias("symbols"), "low", "high"))).alias("pieces"),
        (F.max("high") - F.min("low") + 1 - F.sum("numbers")).alias("missing"),
    )
    # A number at the end of one piece and the start of the next was counted twice.
    split = F.expr("size(filter(pieces, (p, i) -> i > 0 and p.low = pieces[i - 1].high))")
    symbols = F.unhex(F.array_join(F.transform("pieces", lambda p: p["symbols"]), ""))
    return whole.select("conv_id", symbols.alias("symbols"), F.coalesce(F.col("missing") + split, F.lit(0)).alias("gaps"))


def judged(symbols: DataFrame) -> DataFrame:
    """Faults, cost and audit of each conversation from its ``symbols``."""
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar()
        for batch in batches:
            if not len(batch):
                continue
            coded = batch.column("symbols").dictionary_encode()
            found = list(zip(*grammar.judge(coded.dictionary.to_pylist()), strict=True))
            values = [pa.array(c, pa.int64()).take(coded.indices) for c in found[:5]] + [pa.array(found[5], pa.string()).take(coded.indices)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *values], names=["conv_id", "gaps", *counts, "audit"])

    return symbols.mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def find_faults(turns: DataFrame) -> DataFrame:
    """Per conversation its missing turn numbers (``gaps``), its turns by first fault (``blank``,
    ``duplicate``, ``truncated``), neighbours out of order (``illegal``), and the cheapest repair (``cost``, ``audit``)."""
    return judged(_symbols(_keyed(turns)))


def _with_edits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit and then its turns, in order."""
    keyed = _keyed(turns)
    nothing = [F.lit(None).cast(keyed.schema[c].dataType).alias(c) for c in _ORDER]
    edits = audits.select("conv_id", F.lit(0).alias("kind"), *nothing, F.col("audit").alias("text"))
    both = edits.union(keyed.select("conv_id", F.lit(1).alias("kind"), *_ORDER, "text"))
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_ORDER).select("conv_id", "kind", "role", "text")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, str]]:
    """Conversation, role and text of each repaired turn; each conversation begins with a turn without a role."""
    conv, audit, at, state = 0, "", 0, NOTHING
    for batch in batches:
        for conv_id, kind, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            while at < len(audit) and (audit[at] == "I" or kind == 0):
                state, at = _DUE[state], at + 1
                yield conv, ROLES[state - 1], ""
            if kind == 0:
                conv, audit, at, state = conv_id, text, 0, NOTHING
                yield conv, None, ""
                continue
            edit, at = audit[at], at + 1
            if edit == "K":
                state = ROLES.index(next(r for r in ROLES if r[0] == role[0])) + 1
                yield conv, role, text
            elif edit == "R":
                state = _DUE[state]
                yield conv, ROLES[state - 1], text
    for _ in audit[at:]:
        state = _DUE[state]
        yield conv, ROLES[state - 1], ""


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    ``audits`` holds the conversations' edits as ``find_faults`` gives them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, position = [], 0
        schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        for conv, role, text in _repaired(batches):
            if role is None:
                position = 0
                continue
            rows.append({"conv_id": conv, "position": position, "role": role, "text": text})
            position += 1
            if len(rows) == 2000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _with_edits(turns, audits).mapInArrow(run, "conv_id long, position long, role string, text string")


def _digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's turns as ``role:text`` lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convs, digests, state = [], [], None
        for conv, role, text in _repaired(batches):
            if role is None:
                if state:
                    digests.append(state.hexdigest())
                convs.append(conv)
                state, gap = hashlib.sha256(), ""
            else:
                state.update(f"{gap}{role}:{text}".encode())
                gap = "\n"
        if state:
            digests.append(state.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(convs, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])

    return _with_edits(turns, audits).mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What ``find_faults`` says of each conversation, and the digest of its repaired turns.

    ``conversations`` lists the ``conv_id`` of all; one without turns has no faults and an empty audit.
    """
    path = storage.fresh_dir(turns.sparkSession, "conversation-audits")
    find_faults(turns).write.parquet(path)
    audits = turns.sparkSession.read.parquet(path)
    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    found = known.join(audits, "conv_id", "left").join(_digests(turns, audits), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
