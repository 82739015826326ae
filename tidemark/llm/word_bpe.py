"""BPE encoding and decoding of whole texts, for vocabularies with marked word ends.

The frequent words of the corpus are encoded once and compiled, with their ids, into
a minimal automaton, which every worker maps into memory.  All other words are
merged by rank when they occur, so the ids never depend on what counts as frequent.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.llm.tables import read_table, stored
from tidemark.llm.word_automaton import WordAutomaton, compile_words
from tidemark.session import new_run_folder

VOCABULARY = "word_bpe_49k.json"
# A word is frequent if it is at least one in so many; there can't be more such words than that.
FREQUENT_WORDS = 500_000
# Words of up to so many bytes are merged together, longer ones by themselves.
SHORT_BYTES = 32
# Strings that a worker remembers, and words that it counts before passing them on.
REMEMBERED, REMEMBERED_CHARS = 400_000, 60
_POSITION = (1 << 32) - 1
_NEVER = (1 << 63) - 1


def byte_marks() -> list[str]:
    """The character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordVocabulary:
    """Tokens, merges and text rules of a tokenizer file."""

    def __init__(self, definition: dict):
        model, added = definition["model"], definition["added_tokens"]
        end, tokens = model["end_of_word_suffix"], model["vocab"]
        self.tokens = {i: t for t, i in tokens.items()} | {t["id"]: t["content"] for t in added}
        self.inner = [tokens[mark] for mark in byte_marks()]
        self.last = [tokens[mark + end] for mark in byte_marks()]
        # For each mergeable pair: its rank and the token that it becomes.
        self.merges = {(tokens[a] << 32) | tokens[b]: (rank << 32) | tokens[a + b]
                       for rank, (a, b) in enumerate(model["merges"])}
        ordered = sorted(self.merges.items())
        self.pairs, self.joined = (np.array(x, np.int64) for x in zip(*ordered))
        self.special = {t["content"]: array("i", [t["id"]]).tobytes() for t in added}
        self.pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]

    @classmethod
    def read(cls, path: str) -> WordVocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def merge(self, word: bytes) -> bytes:
        """Merge a word's bytes, always the leftmost pair of the lowest rank; ids as packed int32."""
        ids, find = [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]], self.merges.get
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # Rank and position in one number.
        waiting = [(found >> 32) << 32 | i for i in range(size - 1)
                   if (found := find((ids[i] << 32) | ids[i + 1])) is not None]
        heapq.heapify(waiting)
        while waiting:
            top = heapq.heappop(waiting)
            i = top & _POSITION
            j = after[i]
            found = find((ids[i] << 32) | ids[j]) if ids[i] >= 0 and j < size else None
            if found is None or found >> 32 != top >> 32:
                continue  # one of the two has been merged since
            ids[i], ids[j] = found & _POSITION, -1
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else size
                if right < size and (found := find((ids[left] << 32) | ids[right])) is not None:
                    heapq.heappush(waiting, (found >> 32) << 32 | left)
        return array("i", [x for x in ids if x >= 0]).tobytes()

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """The same for many short words, all of which advance by one merge at a time."""
        if not words:
            return []
        size = np.array([len(w) for w in words])
        begin = np.cumsum(size + 1) - size - 1
        # Behind each word lies a mark that pairs with nothing.
        letters = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ids = np.array(self.inner, np.int64)[letters]
        ids[begin + size - 1] = np.array(self.last, np.int64)[letters[begin + size - 1]]
        ids[begin + size] = _POSITION
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)

        def ranked(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Rank and position of each pair in one number, and what it becomes."""
            pair = left << 32 | right
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = self.pairs[found] == pair
            joined = self.joined[found]
            return np.where(known, joined >> 32 << 32 | at, _NEVER), joined & _POSITION

        waiting, becomes = ranked(np.arange(len(ids) - 1), ids[:-1], ids[1:])
        waiting, becomes = np.append(waiting, _NEVER), np.append(becomes, 0)
        while True:
            first = np.minimum.reduceat(waiting, begin)
            i = first[first != _NEVER] & _POSITION
            if not len(i):
                break
            j = after[i]
            k = after[j]
            ids[i], ids[j], waiting[j] = becomes[i], -1, _NEVER
            after[i], before[k] = k, i
            waiting[i], becomes[i] = ranked(i, ids[i], ids[k])
            h = before[i]
            i, h = i[h >= 0], h[h >= 0]
            waiting[h], becomes[h] = ranked(h, ids[h], ids[i])
        kept = ids >= 0
        ends = np.cumsum(kept)
        kept[begin + size] = False
        out = ids[kept].astype(np.int32).tobytes()
        # Each word's mark still counts in `ends`.
        stops = ((ends[begin + size] - np.arange(1, len(words) + 1)) * 4).tolist()
        return [out[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as packed int32."""
        short = iter(self.merge_all([w for w in words if len(w) <= SHORT_BYTES]))
        return [next(short) if len(w) <= SHORT_BYTES else self.merge(w) for w in words]


class TextSplitter:
    """Cuts a text into special tokens and pieces without blanks, and those into words."""

    def __init__(self, vocabulary: WordVocabulary):
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
        self.find = regex.compile(vocabulary.pattern).findall

    def words(self, piece: str) -> list[str]:
        """The words of a piece; letters alone are one word."""
        return [piece] if piece.isalpha() else self.find(piece)

    def pieces(self, text: str) -> Iterator[tuple[bool, list[str]]]:
        """Parts of the text in order: whether special, and the normalized pieces between blanks."""
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                yield True, [part]
            elif part:
                if not part.isascii():
                    # Sigma at a word's end is like any other.
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                yield False, part.lower().replace("\n", " ").split(" ")


class WordEncoder:
    """Encodes batches of texts; remembers a bounded number of strings."""

    def __init__(self, vocabulary: WordVocabulary, automaton: WordAutomaton):
        self.vocabulary, self.automaton = vocabulary, automaton
        self.split = TextSplitter(vocabulary)
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces, whose words are looked up together and merged if they are not frequent."""
        words = {piece: self.split.words(piece) for piece in pieces}
        distinct = list(set(chain.from_iterable(words.values())))
        raw = [w.encode() for w in distinct]
        found = self.automaton.find(raw)
        merged = iter(self.vocabulary.encode([r for r, f in zip(raw, found) if f is None]))
        ids = {w: next(merged) if f is None else f.tobytes() for w, f in zip(distinct, found)}
        return {piece: b"".join(map(ids.__getitem__, some)) for piece, some in words.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed int32."""
        parts = [list(self.split.pieces(text)) for text in texts]
        pieces = set().union(*(some for text in parts for special, some in text if not special))
        if len(self.known) + len(pieces) > REMEMBERED:
            # Pieces of this batch stay: the frequent ones are among them.
            self.known = {p: self.known[p] for p in pieces & self.known.keys()}
        self.known |= self.learn(pieces - self.known.keys())
        find = self.known.__getitem__
        out = [b"".join([self.vocabulary.special[some[0]] if special else b"".join(map(find, some))
                         for special, some in text]) for text in parts]
        for piece in pieces:
            if len(piece) > REMEMBERED_CHARS:
                del self.known[piece]
        return out


def frequent_words(docs: DataFrame, vocabulary: WordVocabulary, one_in: int = FREQUENT_WORDS) -> list[str]:
    """The words that make up at least one in `one_in` of all words; so there are at most `one_in`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = TextSplitter(vocabulary), Counter()

        def words() -> pa.RecordBatch:
            found: Counter[str] = Counter()
            for piece, n in pieces.items():
                for word in split.words(piece):
                    if len(word) <= REMEMBERED_CHARS:
                        found[word] += n
            pieces.clear()
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for special, some in split.pieces(text.as_py() or ""):
                    if not special:
                        pieces.update(some)
                if len(pieces) > REMEMBERED:
                    yield words()
        yield words()

    counted = stored(docs.select("text").mapInArrow(count, "word string, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "words")
    total = counted.agg(F.sum("n")).first()[0] or 0
    return [r["word"] for r in counted.where(F.col("n") * one_in >= total).select("word").collect()]


def share_words(spark: SparkSession, words: dict[bytes, list[int]]) -> str:
    """Compile words into a file in the shared folder; Spark copies it to every executor.

    Returns the name by which tasks find the copy.
    """
    name = f"words-{uuid.uuid4().hex}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_run_folder(spark, "words"), name)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(target)
    out.write(compile_words(words))
    out.close()
    spark.sparkContext.addFile(files.makeQualified(target).toString())
    return name


_encoders: dict[str, WordEncoder] = {}


def _encoder(name: str, vocabulary) -> WordEncoder:
    """The worker's encoder for a file of words; it outlives the task."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = WordEncoder(vocabulary.value, WordAutomaton(SparkFiles.get(name)))
    return _encoders[name]


def encode_words(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and ``token_ids``, an array of int, for every row of `docs`.

    Texts are normalized and put in lower case, and white space is dropped, as the
    vocabulary asks.  Special tokens in a text become their ids.  Null texts count
    as empty, and empty texts have no tokens.  Repeated rows stay, and other columns
    are ignored.  `vocabulary_file` is read on the driver, which also compiles the
    frequent words, of which there are at most `FREQUENT_WORDS`.
    """
    spark = docs.sparkSession
    vocabulary = WordVocabulary.read(vocabulary_file)
    frequent = [w.encode() for w in frequent_words(docs, vocabulary)]
    words = {w: np.frombuffer(ids, np.int32).tolist() for w, ids in zip(frequent, vocabulary.encode(frequent))}
    name, shared = share_words(spark, words), spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, shared)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                ids = encoder.encode([text or "" for text in some.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([some.column(0), column], names=["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>")


def decode_words(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Replace ``token_ids`` by ``decoded``, the tokens joined by one space; keep other columns.

    The vocabulary drops white space and case, so this names the tokens of a text
    rather than giving the text back.  Null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(WordVocabulary.read(vocabulary_file).tokens)
    kept = encoded.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                texts = [" ".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else ""
                         for ids in some.column(0)]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *some.columns[1:]],
                                                 names=["decoded", *some.schema.names[1:]])

    schema = StructType([StructField("decoded", StringType()), *kept.schema.fields])
    return encoded.select("token_ids", *kept.columns).mapInArrow(run, schema)


def document_words(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; return digests of ids and decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_words(read_table(spark, root, "documents"), path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"), "token_ids")
    return decode_words(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
