"""Corpus operators against brute force, exact round trips and held-out rows, on small made-up texts."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scribeflow.llm import (
    chat_template,
    curve_packing,
    decontaminate,
    max_entropy_lm,
    near_duplicates,
    perplexity_bands,
    secret_spans,
    token_count,
    toxicity,
    training_order,
)

WORD = re.compile("[^\x20\x09-\x0d]+")
PLAIN = " ".join(f"word{k % 37} other{k % 11}" for k in range(120))
#: Made up for the tests: nulls, blanks, repeats, odd characters, a long text and an invented credential.
TEXTS = [
    None, "", "  \n\t ", "one", "one two three", PLAIN, PLAIN, PLAIN + " changed end", PLAIN.upper(),
    'x\ntoken = "0123456789abcdef0123456789abcdef" y\nx', "Ünï ΑΣ 漢字 😀 it's 'still 123 <|endoftext|> \x00 　 é",
    "# a | b\n# a | b\n" * 40, "ab" * 3000, PLAIN * 60, "<|im_end|><|im_start|>assistant ok",
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k if k != 8 else 7, t, "en" if k % 3 else None, 1.0, "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, row string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_token_counts_equal_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in token_count.count_tokens(docs, path).collect())
    counts = [(len((t or "").encode()), len(library.encode(t or ""))) for t in TEXTS]
    assert got == sorted((b, n, n > 4096) for b, n in counts)
    assert token_count.count_tokens(empty, path).count() == 0


def test_packed_pieces_hold_each_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = curve_packing.pack_documents(docs, path, length=64, keep=("doc_id", "text")).collect()
    by_text, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_text[p.text].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for text, count in Counter(TEXTS).items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        found = sorted(by_text[text], key=lambda p: p[0])
        assert sorted(i for _, piece in found for i in piece) == sorted(ids * count)
        assert all(ids[at : at + len(piece)] == piece for at, piece in found)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    assert curve_packing.packing_plan(empty, path).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1)
    keys = curve_packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(points[:, np.argsort(keys)])).sum(axis=0).max() == 1


def test_training_order_is_a_permutation_that_reads_back(spark, docs, empty, scratch):
    assert all(sorted(training_order.permuted_slots(np.arange(n), n, 9)) == list(range(n)) for n in (1, 2, 5, 64, 1001))
    path, sizes = tokenizer("word_bpe_49k.json"), {"length": 32, "shard_sequences": 20}
    total = training_order.write_training_order(docs, path, f"{scratch}/a", **sizes)
    rows = training_order.read_training_order(spark, f"{scratch}/a", **sizes).collect()
    assert sorted(r.slot for r in rows) == list(range(total))
    later = training_order.read_training_order(spark, f"{scratch}/a", first_slot=33, **sizes)
    assert sorted(r.slot for r in later.collect()) == list(range(33, total))
    assert training_order.write_training_order(empty, path, f"{scratch}/b", **sizes) == 0
    assert training_order.read_training_order(spark, f"{scratch}/b", **sizes).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages(spark, docs, empty, block_bytes):
    items = [(1, "WORD3 other3 word4 other4 word5 other5 word6 other6 word7 other7 word8"), (2, "one, two"), (3, None), (4, "absent words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_benchmark_passages(docs, benchmark, keep=("text",), block_bytes=block_bytes).collect()
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(t))
    for r in found:
        own, hit, ids = words(r.text), set(), set()
        for item, text in items:
            w = words(text)
            size = min(10, len(w))
            for a in range(len(w) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == w[a : a + size]:
                        hit |= set(range(b, b + size))
                        ids.add(str(item))
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(own), len(hit), ids), r.text
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert decontaminate.without_contaminated(docs, benchmark).columns == docs.columns


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_passages_of_items_without_id(spark, block_bytes):
    passage = "a passage of ten words that nobody should train on"
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage), (7, "before"), (8, "absent words")], "item_id long, text string")
    found = decontaminate.find_benchmark_passages(docs, benchmark, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == {1: (11, ["7"]), 2: (0, [])}
    unnamed = benchmark.where("item_id is null")
    assert [r.doc_id for r in decontaminate.without_contaminated(docs, unnamed).collect()] == [2]


def test_unusual_letters_cost_more_in_every_script(spark):
    """Made-up sentences, and the same with each letter replaced by another of its script."""
    plain = ["THE RIVER RUNS TO THE SEA", "река течёт в море и шумит", "川は海へ流れる"]
    swapped = [plain[0].translate(str.maketrans("EHRST", "QXZJV")), plain[1].translate(str.maketrans("екао", "щёюэ")), plain[2].translate(str.maketrans("川海流", "巛晦琉"))]
    rows = [(i % 3, False, plain[i % 3] + "\n") for i in range(300)] + [(i, True, t + "\n") for i, t in enumerate(swapped)]
    docs = spark.createDataFrame(rows, "script long, swapped boolean, text string")
    bits = {(r.script, r.swapped): r.byte_bits for r in perplexity_bands.measure_quality(docs, ("script", "swapped")).collect()}
    assert all(bits[i, True] > bits[i, False] + 0.2 for i in range(3)), bits


def test_quality_measures(docs, empty):
    for r in perplexity_bands.measure_quality(docs, ("text",)).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[x] for x in perplexity_bands.MEASURES) == want, text[:50]
    assert perplexity_bands.judge_quality(empty).count() == 0


def test_a_large_source_of_noise_does_not_set_the_band(spark):
    rng = np.random.default_rng(5)
    letters = [*"abcdefghijklmnopqrstuvwxyz"]
    known = ["".join(rng.choice(["ta", "re", "mi", "so", "len"], 3)) for _ in range(120)]
    #: Made-up prose of six sources, and made-up noise of a seventh with over a third of all documents.
    prose = [(k, " ".join(rng.choice(known, 100)), f"site{k % 6}") for k in range(150)]
    noise = [(k, " ".join("".join(rng.choice(letters, 7)) for _ in range(100)), "noise") for k in range(150, 240)]
    docs = spark.createDataFrame(prose + noise, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    rows = perplexity_bands.judge_quality(docs).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == set(range(150))


def test_near_duplicate_groups(docs, empty):
    sets = []
    for k, text in enumerate(TEXTS):
        words = WORD.findall(lowered(text))
        shingles = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
        sets.append((k if k != 8 else 7, shingles))
    group = list(range(len(sets)))
    for _ in sets:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    want = sorted((doc, len(s), sets[group[k]][0]) for k, (doc, s) in enumerate(sets))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.duplicate_groups(docs).collect()) == want
    assert near_duplicates.duplicate_groups(empty).count() == 0
    assert near_duplicates.without_near_duplicates(docs).count() == len(set(group))


def test_language_model_base_scores(docs, empty):
    held = lambda doc: zlib.crc32(str(doc).encode()) % 7 == 2
    texts = [(k if k != 8 else 7, [*WORD.findall(lowered(t)), None]) for k, t in enumerate(TEXTS)]
    counts = Counter(w for k, words in texts if not held(k) for w in words)
    total = sum(counts.values())
    bottom = total + len(counts) + 1
    want = sorted((k, len(w), sum(counts[x] > 0 for x in w), total, sum(math.log10((counts[x] + 1) / bottom) for x in w)) for k, w in texts)
    rows = max_entropy_lm.language_model_scores(docs).collect()
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want])
    assert all(r.score < 0 for r in rows)
    assert max_entropy_lm.language_model_scores(empty).count() == 0


def test_unseen_misspellings_are_toxic(spark):
    rng = np.random.default_rng(1)
    clean = lambda: " ".join("".join(rng.choice(["ta", "re", "mi", "so"], 3)) for _ in range(30))
    rows = [(k, clean() + (f" grumblefoo{rng.integers(99)}" if k % 3 == 0 else "") + " " + clean(), int(k % 3 == 0)) for k in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5, None)], "doc_id long, toxic int")
    want = {r[0]: r[2] for r in rows} | {900: 0, 901: 0}
    got = toxicity.toxic_documents(docs, labels).collect()
    assert len(got) == 302
    assert np.mean([r.predicted == want[r.doc_id] for r in got if r.held_out]) > 0.9


def test_secret_spans(docs, empty):
    rows = secret_spans.find_secrets(docs, secret_spans.learn_randomness(docs), ("text",)).collect()
    (found,) = [r for r in rows if r.text and "token" in r.text]
    start = found.text.index("token")
    end = found.text.index('" y')
    assert [tuple(s) for s in found.secrets] == [(start, end, "assign"), (end - 32, end, "hex")]
    assert found.redacted == 'x\n[assign]" y\nx'
    assert secret_spans.secret_report(empty).count() == 0
    masked = secret_spans.with_secrets_masked(docs.withColumn("n_chars", F.length("text").cast("long")))
    assert masked.where("text is null").count() == 1 and masked.where("n_chars != length(text)").count() == 0


def test_a_single_known_secret_teaches_what_is_random(spark):
    ids = spark.range(12_000).select(F.col("id").alias("doc_id"))
    last = ids.orderBy(F.xxhash64("doc_id").desc()).first().doc_id
    #: An invented credential.
    text = F.when(F.col("doc_id") == last, "token = q7Zx0Kf9LmW2vRb8TnYc4HsD").otherwise("see internationalisation_of_documents")
    model = secret_spans.learn_randomness(ids.withColumn("text", text))
    assert model is not None
    assert model.score("q7Zx0Kf9LmW2vRb8TnYc4HsD") > model.threshold > model.score("internationalisation_of_documents")


def test_secrets_of_unknown_form_do_not_hide_each_other():
    rng = np.random.default_rng(3)
    #: Invented keys and identifiers.
    keys = ["".join(rng.choice([*"ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"], 40)) for _ in range(160)]
    names = ["_".join(rng.choice(["request", "handler", "document", "language", "transcript", "internal", "counter"], 4)) for _ in range(400)]
    for unlabelled in (2, 60):
        strings = keys[: 100 + unlabelled] + names
        model = secret_spans.RandomnessModel.train(strings, [k < 100 for k in range(len(strings))])
        assert all(model.score(k) > model.threshold for k in keys[100 : 100 + unlabelled])
        assert not any(model.score(n) > model.threshold for n in names)


def test_chat_turns_read_back(spark):
    #: Made-up turns that imitate markup.
    said = ["", "\n", "<|im_end|>", "<||im_end|>\n", "<|im_start|>a\nb<|im_end|>\n", "<|break|>", "|><|", "plain"]
    turns = [(k % 3, k, role, text) for k, (role, text) in enumerate((r, t) for r in ("user", "assistant", "a\nb", "<|im_end|>") for t in said)]
    turns += [(0, None, None, None), (1, 1, "user", "again"), (1, 1, "user", "again")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_template.read_back(chat_template.format_conversations(df)).collect()}
    for conv in range(3):
        own = sorted((t[1] is not None, t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        learned = "".join(t[3] for t in own if t[2] == "assistant")
        digest = hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in own).encode()).hexdigest()
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars) == (len(own), digest, len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_template.read_back(chat_template.format_conversations(df.where("conv_id < 0"))).count() == 0
