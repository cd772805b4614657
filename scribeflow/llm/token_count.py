"""Counts the tokens of whole texts with a compiled finite-state transducer.

A ``sentencepiece`` BPE model is compiled into a deterministic transducer whose
transitions carry the change in the number of tokens (see ``bpe_transducer``).
All texts of a slice are read at once: chunks run in step from places where the
machine starts over, so each chunk's state map is a constant and the counts of
chunks compose as a prefix sum. The library itself only lists the vocabulary.

Null and empty texts have no tokens; texts of any length are counted whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scribeflow.llm.bpe_transducer import Transducer, once
from scribeflow.llm.texts import annotate, column_bytes, row_sums

TOKEN_LIMIT = 4096
_BLANK = "▁"


class PieceCounter:
    """Token counts as the library gives them for an identity-normalising BPE model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        usual = (i for i in range(library.vocab_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)))
        pieces = {library.id_to_piece(i): i for i in usual}
        letters = sorted({c for piece in pieces for c in piece})
        if not set(letters) <= set(pieces):
            raise ValueError("the model merges characters that are not pieces themselves")
        place = {c: k for k, c in enumerate(letters)}
        merges = {}
        for piece, token in pieces.items():
            for k in range(1, len(piece)):
                if piece[:k] in pieces and piece[k:] in pieces:
                    merges[pieces[piece[:k]], pieces[piece[k:]]] = -library.get_score(token), token
        # One more symbol stands for all characters that are spelled in bytes.
        unknown = library.vocab_size()
        spelling = {token: tuple(place[c] for c in piece) for piece, token in pieces.items()}
        self.machine = Transducer(merges, spelling | {unknown: (len(letters),)}, [*(pieces[c] for c in letters), unknown])
        self.symbols = np.full(0x110000, len(letters), np.int64)
        self.symbols[[ord(c) for c in letters]] = np.arange(len(letters))
        self.blank = place[_BLANK]
        self.symbols[ord(" ")] = self.blank

    def count(self, column: pa.Array) -> np.ndarray:
        data, rows = column_bytes(column)
        begins = np.append((data & 0xC0) != 0x80, True)
        at = np.flatnonzero(begins)
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        symbols = self.symbols[points]
        extra = np.where(symbols == len(self.machine.symbols) - 1, np.diff(at) - 1, 0)
        # Every text that is not empty begins with a blank.
        starts = np.searchsorted(at, rows)
        filled = np.diff(starts) > 0
        fronts = starts[:-1][filled]
        symbols, extra = np.insert(symbols, fronts, self.blank), np.insert(extra, fronts, 0)
        starts = starts + np.append(0, np.cumsum(filled))
        first = np.zeros(len(symbols), bool)
        first[starts[:-1][filled]] = True
        change, _, _ = self.machine.run(symbols, first)
        return row_sums(change + extra, starts)


def count_tokens(docs: DataFrame, model_path: str, keep: tuple[str, ...] = ("doc_id",), limit: int = TOKEN_LIMIT) -> DataFrame:
    """The ``keep`` columns with ``n_bytes`` (UTF-8), ``n_tokens`` and whether those are over ``limit``."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = once(("pieces", hash(model.value)), lambda: PieceCounter(model.value))
        return lambda column: [np.diff(column_bytes(column)[1]), counter.count(column)]

    fields = [T.StructField(x, T.LongType()) for x in ("n_bytes", "n_tokens")]
    return annotate(docs, keep, fields, start).withColumn("over_limit", F.col("n_tokens") > limit)
