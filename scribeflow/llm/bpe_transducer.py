"""Byte-pair tokenizers compiled into deterministic finite-state transducers.

A BPE tokenizer merges pairs by rank until none is left. Two facts turn that
into a left-to-right machine: cutting an encoded text between two tokens leaves
both halves encoded as before, and a sequence of tokens is the encoding of its
text exactly if each neighbouring pair is. So the last token of every prefix can
be told from the last tokens of shorter prefixes. A state holds what may still
matter: for each place where a token could have begun, the position in the
trie of tokens, the token before it and the number of tokens up to it. Each
transition carries the change in the number of tokens.

States are compiled when first met and kept for later tasks of the process, up to
``MAX_STATES``; the table then starts anew, which changes no result and bounds its memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

MAX_STATES = 300_000
_LANE = 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_WHOLE = (-1, -1, -1)


class Transducer:
    """``merges`` gives for a pair of tokens its rank and the merged token; ``spelling`` each token's symbols (0, 1, ...)."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]], spelling: dict[int, tuple[int, ...]], symbols: list[int]):
        self.merges, self.spelling, self.symbols = merges, spelling, symbols
        self.children: list[dict[int, int]] = [{}]
        self.token_at = [-1]
        n = len(symbols)
        self.touching = np.zeros((n, n), bool)
        #: The rank and the two parts of each token's last merge.
        self.made: dict[int, tuple[int, int, int]] = {}
        for token, spelled in spelling.items():
            if len(spelled) > 1 and self._encode(spelled) != [token]:
                continue  # merges never arrive at it
            node = 0
            for s in spelled:
                if s not in self.children[node]:
                    self.children[node][s] = len(self.children)
                    self.children.append({})
                    self.token_at.append(-1)
                node = self.children[node][s]
            self.token_at[node] = token
            self.touching[list(spelled[:-1]), list(spelled[1:])] = True
        self.length = np.ones(max(spelling) + 1, np.int64)
        for token, spelled in spelling.items():
            self.length[token] = len(spelled)
        self._clear()

    def _clear(self) -> None:
        self.ids = {((0, -1, 0),): 0}
        self.states = [((0, -1, 0),)]
        self.fits: dict[tuple[int, int], bool] = {}
        self._resize(20)

    def _resize(self, bits: int) -> None:
        old = getattr(self, "keys", np.zeros(0, np.int64)), getattr(self, "values", None)
        self.bits = bits
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.zeros((1 << bits, 3), np.int32)
        self.edges = 0
        if bits > 20:
            for at in np.flatnonzero(old[0] >= 0).tolist():
                self._put(int(old[0][at]), old[1][at])

    def _put(self, key: int, value: Iterable[int]) -> None:
        at = (key * int(_SPREAD) & 0xFFFFFFFFFFFFFFFF) >> (64 - self.bits)
        while self.keys[at] >= 0:
            at = (at + 1) & ((1 << self.bits) - 1)
        self.keys[at], self.values[at] = key, value
        self.edges += 1

    def _encode(self, spelled: tuple[int, ...]) -> list[int]:
        tokens = [self.symbols[s] for s in spelled]
        while len(tokens) > 1:
            ranked = [(self.merges[p][0], k) for k, p in enumerate(zip(tokens, tokens[1:], strict=False)) if p in self.merges]
            if not ranked:
                break
            rank, k = min(ranked)
            left, right = tokens[k : k + 2]
            tokens[k : k + 2] = [self.merges[left, right][1]]
        if len(tokens) == 1 and len(spelled) > 1:
            self.made[tokens[0]] = rank, left, right
        return tokens

    def _follows(self, before: int, token: int) -> bool:
        """Whether the two tokens stand side by side in the encoding of their text.

        Undoes their merges from the last one on. They stay apart unless the
        parts that meet at their border at some time merge before the next merge
        inside either token; of equal ranks the leftmost goes first.
        """
        if before < 0:
            return True
        pair = before, token
        if pair in self.fits:
            return self.fits[pair]
        left, right, limit, apart = before, token, (1 << 40, 0), True
        while True:
            merge = self.merges.get((left, right))
            if merge and (merge[0], 1) < limit:
                apart = False
                break
            rank_left, rank_right = self.made.get(left, _WHOLE), self.made.get(right, _WHOLE)
            if rank_left[0] < 0 and rank_right[0] < 0:
                break
            if rank_left[0] > rank_right[0]:
                left, limit = rank_left[2], (rank_left[0], 0)
            else:
                right, limit = rank_right[1], (rank_right[0], 2)
        self.fits[pair] = apart
        return apart

    def _compile(self, key: int) -> None:
        """Adds the transition of one state on one symbol: next state, change in tokens, last token."""
        state, symbol = divmod(key, len(self.symbols))
        live, last, change = [], -1, 0
        for node, before, count in self.states[state]:
            node = self.children[node].get(symbol)
            if node is None:
                continue
            if last < 0 and self.token_at[node] >= 0 and self._follows(before, self.token_at[node]):
                last, change = self.token_at[node], count + 1
            if self.children[node]:
                live.append((node, before, count))
        reached = (*((node, before, count - change) for node, before, count in live), (0, last, 0))
        if reached not in self.ids:
            self.ids[reached] = len(self.states)
            self.states.append(reached)
        if self.edges * 4 > 1 << self.bits:
            self._resize(self.bits + 1)
        self._put(key, (self.ids[reached], change, last))

    def _find(self, keys: np.ndarray) -> np.ndarray:
        while True:
            at = ((keys.view(np.uint64) * _SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)
            wrong = np.flatnonzero(self.keys[at] != keys)
            missing = []
            while len(wrong):
                empty = self.keys[at[wrong]] < 0
                missing.append(keys[wrong[empty]])
                wrong = wrong[~empty]
                at[wrong] = (at[wrong] + 1) & ((1 << self.bits) - 1)
                wrong = wrong[self.keys[at[wrong]] != keys[wrong]]
            missing = np.unique(np.concatenate(missing)) if missing else ()
            if not len(missing):
                return at
            for key in missing.tolist():
                self._compile(key)

    def run(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Reads the symbols of all texts at once; ``first`` marks where a text or word begins.

        Returns for each symbol the change in the number of tokens and the last
        token, and where the machine starts over: at ``first`` and between
        symbols that no token holds side by side. Chunks are cut at such places,
        so the state map of each is a constant; all chunks run in step, and
        composing their counts is a prefix sum over ``change``.
        """
        if len(self.states) > MAX_STATES:
            self._clear()
        n = len(symbols)
        change, last = np.zeros(n, np.int32), np.zeros(n, np.int32)
        anew = first.copy()
        anew[1:] |= ~self.touching[symbols[:-1], symbols[1:]]
        starts = np.flatnonzero(anew)
        if not n:
            return change, last, starts
        cuts = np.unique(np.searchsorted(starts, np.arange(0, n, _LANE)))
        cuts = starts[cuts[cuts < len(starts)]]
        lengths = np.diff(np.append(cuts, n))
        order = np.argsort(-lengths, kind="stable")
        at, lengths = cuts[order], lengths[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        state = np.zeros(len(at), np.int64)
        for active in running.tolist():
            at, state = at[:active], state[:active]
            state[anew[at]] = 0
            edges = self._find(state * len(self.symbols) + symbols[at])
            found = self.values[edges]
            state, change[at], last[at] = found[:, 0].astype(np.int64), found[:, 1], found[:, 2]
            at = at + 1
        return change, last, starts

    def tokens(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in order, and the position of each one's last symbol."""
        _, last, starts = self.run(symbols, first)
        ends = np.zeros(len(symbols), bool)
        at = np.append(starts[1:], len(symbols))[: len(starts)] - 1
        while len(at):
            ends[at] = True
            at = at - self.length[last[at]]
            going = at >= starts
            at, starts = at[going], starts[going]
        ends = np.flatnonzero(ends)
        return last[ends], ends


_made: dict[object, object] = {}


def once(key: object, make: Callable[[], object]) -> object:
    """A compiled tokenizer per process: later tasks of the same worker go on with its states."""
    if key not in _made:
        _made[key] = make()
    return _made[key]
