"""Byte-level BPE encoding and decoding of whole texts.

Each match of the split pattern (a pre-token) is encoded by itself.  A minimal
perfect hash finds pre-tokens that are vocabulary entries as they stand; all
others are merged by rank, with a heap over linked bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidemark.llm.tables import read_table

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.tiktoken"
# Encoded strings that a worker remembers, and their greatest length.
REMEMBERED, REMEMBERED_CHARS = 500_000, 60
_MASK, _POSITION = (1 << 64) - 1, (1 << 40) - 1


class PerfectHash:
    """Maps each of n byte strings to its own slot of n (hash and displace).

    Strings are dealt to small buckets.  From the largest bucket down, each gets
    the first seed that sends all its strings to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = max(1, len(keys)), len(keys) // 3 + 1
        groups: list[list[int]] = [[] for _ in range(self.buckets)]
        for key in keys:
            h = xxhash.xxh3_64_intdigest(key)
            groups[h % self.buckets].append(h)
        self.seeds = [0] * self.buckets
        taken = bytearray(self.size)
        for b in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            seed = 0
            while groups[b]:
                slots = {self._slot(h, seed) for h in groups[b]}
                if len(slots) == len(groups[b]) and not any(taken[s] for s in slots):
                    for s in slots:
                        taken[s] = 1
                    break
                seed += 1
            self.seeds[b] = seed

    def _slot(self, h: int, seed: int) -> int:
        mixed = ((h ^ (seed * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93) & _MASK
        return (mixed >> 32) % self.size

    def slot(self, key: bytes) -> int:
        """The key's slot; a string outside the set gets any slot."""
        h = xxhash.xxh3_64_intdigest(key)
        return self._slot(h, self.seeds[h % self.buckets])


class Vocabulary:
    """Token byte strings by rank, with the lookups that encoding needs."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.hash = PerfectHash(list(tokens.values()))
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * self.hash.size
        for rank, token in tokens.items():
            self.slots[self.hash.slot(token)] = (token, rank)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: on each line a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)})

    def rank(self, token: bytes) -> int:
        """The rank of a byte string, -1 if it is no entry."""
        found, rank = self.slots[self.hash.slot(token)]
        return rank if found == token else -1


class Encoder:
    """Encodes texts by one vocabulary; remembers a bounded number of strings."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(PATTERN).findall
        self.solid = regex.compile(r"\S(?:.*\S)?", regex.DOTALL).fullmatch
        self.bytes = [vocabulary.rank(bytes([b])) for b in range(256)]
        # Every pair of tokens that makes up a third, by which merging goes on.
        ranks = {token: rank for rank, token in vocabulary.tokens.items()}
        self.merged = {(ranks[t[:i]] << 24) | ranks[t[i:]]: rank for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes | None] = {}

    def merge(self, word: bytes) -> bytes:
        """Merge a word's bytes, always the leftmost pair of the lowest rank."""
        ids, merged = [self.bytes[b] for b in word], self.merged.get
        end = len(ids)
        # The heap holds rank and position in one number; ids of merged bytes are -1.
        heap = [(rank << 40) | i for i in range(end - 1)
                if (rank := merged((ids[i] << 24) | ids[i + 1])) is not None]
        if heap:
            heapq.heapify(heap)
            after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            top = heapq.heappop(heap)
            rank, i = top >> 40, top & _POSITION
            j = after[i]
            if ids[i] < 0 or j == end or merged((ids[i] << 24) | ids[j]) != rank:
                continue  # one of the two has been merged since
            ids[i], ids[j] = rank, -1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                if (found := merged((rank << 24) | ids[k])) is not None:
                    heapq.heappush(heap, (found << 40) | i)
            h = before[i]
            if h >= 0 and (found := merged((ids[h] << 24) | rank)) is not None:
                heapq.heappush(heap, (found << 40) | h)
        return array("i", [x for x in ids if x >= 0]).tobytes()

    def encode_word(self, word: str) -> bytes:
        raw = word.encode()
        rank = self.vocabulary.rank(raw)
        return array("i", [rank]).tobytes() if rank >= 0 else self.merge(raw)

    def encode_part(self, text: str) -> bytes:
        """Encode text whose ends are also ends of pre-tokens; ids as packed int32."""
        out = []
        for word in self.split(text):
            known = self.words.get(word)
            if known is None:
                known = self.encode_word(word)
                if len(word) <= REMEMBERED_CHARS:
                    if len(self.words) >= REMEMBERED:
                        self.words.clear()
                    self.words[word] = known
            out.append(known)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Encode a whole text; ids as packed int32.

        A single space between two other characters always starts a pre-token,
        so what lies between such spaces is encoded by itself and remembered.
        """
        first, *parts = text.split(" ")
        found = list(map(self.pieces.get, parts))
        if None in found:
            for i, part in enumerate(parts):
                if found[i] is None:
                    found[i] = self.pieces.get(part)
                if found[i] is None and self.solid(part):
                    found[i] = self.encode_part(" " + part)
                    if len(part) <= REMEMBERED_CHARS:
                        if len(self.pieces) >= REMEMBERED:
                            self.pieces.clear()
                        self.pieces[part] = found[i]
        if None not in found and (not parts or self.solid(first)):
            return self.encode_part(first) + b"".join(found)
        # Other white space meets a space somewhere: join those parts before encoding.
        out, open_parts = [], [first]
        for part, known in zip(parts, found):
            if known is not None and open_parts[-1] and self.solid(open_parts[-1][-1]):
                out.append(self.encode_part(" ".join(open_parts)))
                open_parts = ["", part]
            else:
                open_parts.append(part)
        return b"".join([*out, self.encode_part(" ".join(open_parts))])


_encoders: dict[str, Encoder] = {}


def encode_texts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id column and ``token_ids``, an array of int, for every row.

    Null texts count as empty, and empty texts have no tokens.  Repeated rows
    stay, and other columns are ignored.  `vocabulary_file` is read on the
    driver; its size does not depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(vocabulary_file)
        if encoder is None:
            encoder = _encoders[vocabulary_file] = Encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                ids = [encoder.encode(text.as_py() or "") for text in some.column(1)]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                column = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([some.column(0), column], names=[id_col, "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, token_ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Replace ``token_ids`` by ``decoded``, the bytes that they stand for; keep other columns."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_file).tokens)
    kept = encoded.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                texts = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                         for ids in some.column(0)]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), *some.columns[1:]],
                                                 names=["decoded", *some.schema.names[1:]])

    schema = StructType([StructField("decoded", BinaryType()), *kept.schema.fields])
    return encoded.select("token_ids", *kept.columns).mapInArrow(run, schema)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Encode and decode every document; return digests of ids and decoded bytes.

    Comparing ``decoded_sha256`` with the digest of a text proves that its
    tokens stand for exactly that text.
    """
    path = vocabulary_file or default_vocabulary()
    encoded = encode_texts(docs, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"), "token_ids")
    return decode_ids(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token and byte digests of every document."""
    return token_digests(read_table(spark, root, "documents"))
