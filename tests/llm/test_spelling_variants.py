"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

import pytest

from scribeflow.llm import spelling_variants
from scribeflow.llm.spelling_variants import FORM_RATIO, MIN_COUNT, MIN_LENGTH


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    dice = random.Random(2)
    words = {"".join(dice.choice("abéÿ") for _ in range(dice.randint(6, 9))) for _ in range(500)}
    words |= {"a" * n for n in (7, 8, 9, 300, 301)} | {"ab" * 700, "ab" * 700 + "x", "straßenbahn", "strassenbahn"}
    return {w: dice.choice((1, 2, 3, 30, 400)) for w in sorted(words)} | {"variantes": 4, "variante": 50, "variant": 600}


def test_all_near_words_are_found(spark, counts):
    texts = [(f"{w.replace('a', 'A')}1" * n,) for w, n in counts.items() if len(w) < 100] + [(w,) for w, n in counts.items() if len(w) >= 100 for _ in range(n)]
    docs = spark.createDataFrame([(*t, "clash") for t in [*texts, (None,), ("",), ("漢字 Αθήνα 42",)]], "text string, word string").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(docs).collect()}
    known = {w: n for w, n in counts.items() if n >= MIN_COUNT and len(w) >= MIN_LENGTH}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    form = {w: min(xs, key=lambda x: (-known[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in form.items() if known[x] >= FORM_RATIO * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert any(form.get(x) for x in form.values())


def test_no_documents(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
