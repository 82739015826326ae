"""Word BPE on made-up texts, compared with the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import word_bpe
from tidemark.llm.word_automaton import WordAutomaton, compile_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_automaton_finds_just_its_words(tmp_path):
    rng = random.Random(4)
    words = {bytes(rng.choice(b"ab\xff") for _ in range(rng.randrange(1, 9))): [rng.randrange(99)] * rng.randrange(3)
             for _ in range(500)}
    (tmp_path / "some").write_bytes(compile_words(words))
    others = [w + b"a" for w in words] + [w[:-1] for w in words] + [b"", b"zz"]
    automaton = WordAutomaton(str(tmp_path / "some"))
    asked = [*words, *others]
    found = [None if ids is None else ids.tolist() for ids in automaton.find(asked)]
    assert found == [words.get(w) for w in asked]
    # Endings are shared: two words with three equal last letters need no states of their own for those.
    (tmp_path / "few").write_bytes(compile_words({b"axyz": [1], b"bxyz": [2]}))
    assert len(WordAutomaton(str(tmp_path / "few")).final) == 5
    (tmp_path / "none").write_bytes(compile_words({}))
    assert WordAutomaton(str(tmp_path / "none")).find([b"a"]) == [None]


def test_merging_equals_the_library(library):
    vocabulary, rng = word_bpe.WordVocabulary.read(PATH), random.Random(8)
    for _ in range(200):
        words = ["".join(rng.choice("aeinrstéł") for _ in range(rng.randrange(1, 40))) for _ in range(rng.randrange(40))]
        want = [library.encode(w, add_special_tokens=False).ids for w in words]
        raw = [w.encode() for w in words]
        for found in ([vocabulary.merge(r) for r in raw], vocabulary.merge_all(raw), vocabulary.encode(raw)):
            assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == want


def test_texts_equal_the_library(spark, library, monkeypatch):
    # Made-up texts: odd blanks, marks, capitals, special tokens, a very long word, repeated and missing rows.
    rng = random.Random(6)
    odd = ["ab", "'s", "'T", "Σ", "ΑΣ", "İ", "é", "12", "…!", "\x85", "\x1c", "　", "\n", " ", "한글", "😀",
           "<|startoftext|>", "<|endoftext|>", "<|endof"]
    texts = [None, "", "  \n", "z" * 50_000, "same words", "same words", "It's THE letter's 2nd, isn't it?"]
    texts += ["".join(rng.choice(odd) for _ in range(rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame([(f"d{i}", t, 1) for i, t in enumerate(texts)], "doc_id string, text string, decoded int")
    want = {f"d{i}": library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    for one_in in (1, 20, word_bpe.FREQUENT_WORDS):
        monkeypatch.setattr(word_bpe.frequent_words, "__defaults__", (one_in,))
        encoded = word_bpe.encode_words(docs, PATH)
        assert {r["doc_id"]: r["token_ids"] for r in encoded.collect()} == want
    decoded = {r["doc_id"]: r["decoded"] for r in word_bpe.decode_words(encoded, PATH).collect()}
    assert decoded == {k: library.decode(ids, skip_special_tokens=False) for k, ids in want.items()}
    assert word_bpe.encode_words(docs.limit(0), PATH).count() == 0


def test_frequent_words_count_every_text(spark):
    docs = spark.createDataFrame([("b a",), ("b c's",), (None,), ("B",)], "text string")
    assert word_bpe.frequent_words(docs, word_bpe.WordVocabulary.read(PATH), 3) == ["b"]
