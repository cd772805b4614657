"""Token ids of many texts at once: the library encodes each distinct word, numpy does the rest."""

from __future__ import annotations

import json
import unicodedata

import numpy as np

from scribeflow.llm.texts import Numbering, spans_hash

#: Words that a process remembers before it starts anew.
MAX_WORDS = 650_000

_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for c in range(0x110000):
        major = unicodedata.category(chr(c))[0]
        if major in "LN":
            kinds[c] = _LETTER if major == "L" else _NUMBER
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


class WordTokenizer:
    """Encodes texts as ``tokenizers`` does with a lower-casing word-end BPE file, many at a time.

    Texts are cut into words with array operations, and each distinct word goes
    through the library once. ``definition`` is the file's content. Texts that hold one of its special
    tokens, or a capital sigma (whose lower case depends on its place), are
    left to the library itself.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        suffix, vocabulary = parsed["model"]["end_of_word_suffix"], parsed["model"]["vocab"]
        #: Which tokens end a word.
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[token for text, token in vocabulary.items() if text.endswith(suffix)]] = True
        self.kinds = _character_kinds()
        self._forget()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order and where each text's ids start (one more at the end)."""
        odd = [k for k, x in enumerate(texts) if "Σ" in x or any(s in x for s in self.special)]
        plain = [x if x.isascii() else unicodedata.normalize("NFC", x) for x in texts]
        for k in odd:
            plain[k] = ""
        plain = [x.lower() for x in plain]
        joined = "\n".join(plain) + "\n"
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        bytes_at = np.flatnonzero((data & 0xC0) != 0x80)
        rows = np.cumsum([0, *(len(x) + 1 for x in plain)])
        kinds = self.kinds[points]
        first = kinds != _SPACE
        first[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER)
        for at in np.flatnonzero(first & (points == 0x27)).tolist():
            size = next((len(s) for s in ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d") if joined.startswith(s, at)), 0)
            if size:  # the regular expression takes a contraction before a run of letters
                first[at + 1] = False
                first[at + size] = kinds[at + size] != _SPACE
        ends = kinds != _SPACE
        ends[:-1] &= first[1:] | (kinds[1:] == _SPACE)
        byte_starts = np.append(bytes_at, len(data))
        start, end = byte_starts[:-1][first], byte_starts[1:][ends]
        words = self._words(data, start, end)
        offsets = np.append(0, np.cumsum(self.sizes[words]))
        ids = self.pool[np.repeat(self.places[words] - offsets[:-1], self.sizes[words]) + np.arange(offsets[-1])]
        starts = offsets[np.searchsorted(start, byte_starts[rows])]
        if odd:
            pieces = [ids[a:b] for a, b in zip(starts, starts[1:], strict=False)]
            for k in odd:
                pieces[k] = np.array(self.library.encode(texts[k], add_special_tokens=False).ids, np.int32)
            return np.concatenate(pieces), np.cumsum([0, *map(len, pieces)])
        return ids, starts

    def _forget(self) -> None:
        self.known = Numbering()
        self.pool = np.zeros(0, np.int32)
        self.places = self.sizes = np.zeros(0, np.int64)

    def _words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each word; the library reads only words not met before."""
        if self.known.count > MAX_WORDS:
            self._forget()
        hashes = spans_hash(data, start, end)
        numbers = self.known.find(hashes)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            distinct, where = np.unique(hashes[new], return_index=True)
            content = data.tobytes()
            words = [content[a:b].decode() for a, b in zip(start[new[where]].tolist(), end[new[where]].tolist(), strict=True)]
            # Blanks part words without being tokens, so all go through the library as one text.
            ids = np.array(self.library.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
            sizes = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)
            self.places = np.append(self.places, len(self.pool) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.pool = np.append(self.pool, ids)
            self.known.add(distinct)
            numbers = self.known.find(hashes)
        return numbers
