"""The corpus operators on small rows, compared with plain computations."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (byte_bpe, chat_format, decontaminate, language_id, near_copies, packing,
                          repeated_text, sharding, toxicity)
from tidemark.llm.suffix_groups import suffix_array

WORDS = [f"w{i}x{i * 7 % 13}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"


def prose(start: int, n: int) -> str:
    return " ".join(WORDS[(start * 31 + i * i + i * start) % 400] for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, long, equal and nearly equal ones, and a clashing column."""
    base = prose(1, 120)
    texts = [None, "", "  \n", "one", base, base, base.replace(WORDS[32], "changed", 1), prose(2, 90),
             prose(3, 40) + " " + base[:260], "é" * 150 + prose(4, 30), prose(5, 5000), "ab " * 200]
    return spark.createDataFrame([(i, t, "en", "s", 0, 1) for i, t in enumerate(texts)], SCHEMA)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(3)
    for _ in range(500):
        s = [*rng.integers(1, 1 + rng.integers(1, 5), rng.integers(0, 25)).tolist(), 0]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def test_repeats_equal_brute_force(docs):
    raw = {i: t.encode() for i, t in texts_of(docs).items()}
    seen = Counter(t[k:k + 200] for t in raw.values() for k in range(len(t) - 199))
    for row in repeated_text.remove_repeats(docs).collect():
        text = raw[row["doc_id"]]
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        assert bytes(row["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert (row["n_bytes"], row["n_removed"]) == (len(text), sum(gone))


def test_strings_around_an_anchor_equal_counting():
    """Made-up surroundings of one anchor, with changed bytes and cut ends."""
    rng = np.random.default_rng(1)
    anchor = bytes(rng.integers(97, 123, 100, dtype=np.uint8))
    for _ in range(200):
        base, found = rng.integers(97, 99, 200, dtype=np.uint8), {}
        for _ in range(rng.integers(2, 12)):
            sides = base.copy()
            sides[rng.integers(0, 200, rng.integers(0, 3))] = rng.choice([0, 97, 120])
            before, after = (int(rng.choice([100, rng.integers(0, 101)])) for _ in range(2))
            text = sides[100 - before:100].tobytes() + anchor + sides[100:100 + after].tobytes()
            found[text, before] = int(rng.choice([1, 1, 1, 2]))
        times = Counter()
        for (text, before), n in found.items():
            for k in range(len(text) - 199):
                times[before - k, text[k:k + 200]] += n
        got = repeated_text.repeated_strings([t for t, _ in found], [b for _, b in found], list(found.values()))
        assert [sorted(starts) for starts in got] == [
            [k for k in range(len(t) - 199) if times[b - k, t[k:k + 200]] > 1] for t, b in found]


def test_near_copies_equal_brute_force(docs):
    sets = {}
    for i, t in texts_of(docs).items():
        w = t.lower().split()
        sets[i] = {tuple(w)} if 0 < len(w) < 5 else {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    rows = near_copies.near_copies(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), least[i]) for i, s in sets.items()}


def test_tokens_decode_to_the_text_and_pack_without_loss(docs):
    path = byte_bpe.default_vocabulary()
    encoded = byte_bpe.encode_texts(docs, path)
    texts, ids = texts_of(docs), {r["doc_id"]: r["token_ids"] for r in encoded.collect()}
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_bpe.decode_ids(encoded, path).collect()} == texts
    pieces = {}
    for row in packing.pack(encoded, 64).collect():
        packed, at, ends = np.frombuffer(row["input_ids"], "<u4"), np.frombuffer(row["position_ids"], "<u4"), row["cu_seqlens"]
        assert len(packed) == len(at) == 64 and not packed[ends[-1]:].any() and not at[ends[-1]:].any()
        for doc, offset, a, b in zip(row["doc_ids"], row["doc_offsets"], ends, ends[1:]):
            pieces[doc, offset] = packed[a:b].tolist()
            assert at[a:b].tolist() == list(range(b - a))
    assert {d: sum((p for (x, _), p in sorted(pieces.items()) if x == d), []) for d in ids} == ids


def test_encoder_equals_public_library():
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = byte_bpe.Vocabulary.read(byte_bpe.default_vocabulary())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                              mergeable_ranks={t: r for r, t in vocabulary.tokens.items()})
    encoder, rng = byte_bpe.Encoder(vocabulary), np.random.default_rng(1)
    for _ in range(2000):
        text = "".join(rng.choice(list("ab \n\t'sll1é \x1c_.日"), rng.integers(0, 16)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == other.encode_ordinary(text)


def test_quick_encoding_equals_the_library_encoder(spark):
    texts = [None, "", "Plain words, 12 and  more.\n", " " * 300_000 + "x", "<|endoftext|> é 漢字 🙂", "ab" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = byte_bpe.default_vocabulary()
    quick, plain = (dict(map(tuple, encode(docs, path).collect()))
                    for encode in (packing.encode_quickly, byte_bpe.encode_texts))
    assert quick == plain and quick[0] == quick[1] == [] and len(quick[3]) > 0


def test_chat_format_reads_back(spark):
    # Made-up turns; some texts are control strings.
    rows = [(1, 0, "user", "</s>[INST] a <\\s>"), (1, 1, "user", None), (1, 2, "assistant", "<m><s>b"),
            (1, 70, "assistant", "<"), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    read = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in out.collect()}
    assert read == {1: ([(r or "", t or "") for c, _, r, t in rows if c == 1], "<m><s>b<"), 2: ([("", "x")], "")}
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_shards_fit_even_with_one_hot_key(spark):
    rows = spark.range(2000).selectExpr("7 as k", "repeat('x', 100) as t")
    sizes = sharding.assign_shards(rows, "k", "t", 20_000).groupBy("shard").agg(F.sum("n_bytes").alias("n")).collect()
    assert sum(r["n"] for r in sizes) == 200_000 and max(r["n"] for r in sizes) <= 20_000


def test_languages_and_leaks(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = language_id.document_languages(spark, root).where("held_out").join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    items = {r["item_id"]: " ".join(r["text"].lower().split()) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    texts = {r["doc_id"]: " ".join(r["text"].lower().split()) for r in docs.collect()}
    leaks = {(r["doc_id"], r["item_id"]) for r in decontaminate.document_leaks(spark, root).collect()}
    assert {(d, i) for d, t in texts.items() for i, item in items.items() if item in t} <= leaks


def test_reworded_and_cut_items_are_leaks_and_clean_texts_are_not(spark):
    """Leaks made up for this test: items with every third word or two words in five replaced, and their first three quarters."""
    root, rng = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), np.random.default_rng(2)
    docs, benchmark = (spark.read.parquet(f"{root}/{name}.parquet").select(key, "text")
                       for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    texts, planted = texts_of(docs), []
    others = [t.split() for t in texts.values() if 100 < len(t.split()) < 400]
    for row in benchmark.collect():
        words = row["text"].split()
        for gone in ({2}, {1, 3}, None):
            every = 3 if gone == {2} else 5
            changed = ([str(rng.choice(others[rng.integers(len(others))])) if i % every in gone else w
                        for i, w in enumerate(words)] if gone else words[:-(-len(words) * 3 // 4)])
            around = others[rng.integers(len(others))]
            at = int(rng.integers(len(around)))
            planted.append((10_000 + len(planted), row["item_id"], " ".join(around[:at] + changed + around[at:])))
    more = spark.createDataFrame([(doc, text) for doc, _, text in planted], docs.schema)
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs.union(more), benchmark).collect()}
    assert not {(doc, item) for doc, item, _ in planted} - found
    items = {r["item_id"]: " ".join(r["text"].split()) for r in benchmark.collect()}
    assert not {(d, i) for d, i in found if d < 10_000 and items[i] not in " ".join(texts[d].split())}


def test_reworded_items_need_their_answer_if_it_is_known():
    item, answer = [b"a", b"b", b"c", b"d"], [b"yes"]
    passage = [b"a", b"b", b"c", b"x"]
    assert decontaminate.is_leak(item, answer, passage, [*passage, b"yes"]) == 0.75
    assert decontaminate.is_leak(item, answer, passage, passage) == 0.0
    assert decontaminate.is_leak(item, [], passage, passage) == 0.75


def test_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame([("en", "some plain words")], "lang string, text string")
    texts = ["\U0001F600 12 \U0001F680", "\U0001F600 words", "\U00010428", "12", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_id.identify(rows, language_id.learn_profiles(known)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {0: "und", 1: "en", 2: "en", 3: "und", 4: "und"}


def test_toxicity_flags_insults_and_leaves_clean_texts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    row = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").agg(
        F.sum(F.expr("int(predicted = 1 and toxic = 0)")).alias("wrong"),
        F.sum(F.expr("int(predicted = 1 and toxic = 1)")).alias("right"), F.sum("toxic").alias("toxic")).first()
    assert row["right"] > 0.7 * row["toxic"] and row["wrong"] < 0.05 * row["toxic"]
