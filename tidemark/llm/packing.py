"""Pack token ids into rows of one length by best-fit decreasing.

Documents longer than a row are split without loss.  The pieces of a block of
documents are then placed from the longest down, each in the row with the least
room that still holds it.  A segment tree over capacities finds that row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.byte_bpe import PATTERN, Encoder, Vocabulary, default_vocabulary
from tidemark.llm.tables import read_table

ROW_TOKENS = 4096
# Tokens that a task packs together; this bounds its memory.
BLOCK_TOKENS = 1 << 21

SCHEMA = ("doc_ids array<long>, doc_offsets array<long>, cu_seqlens array<int>, "
          "input_ids binary, position_ids binary")


class Capacities:
    """Rows by free room; finds the least room that is enough in logarithmic time."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least `length`."""
        node = self.leaves + length
        if not self.open[node]:
            # Climb to the first subtree on the right that has a row, then go down its left edge.
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node >>= 1


def best_fit(lengths: list[int], row_tokens: int) -> list[list[int]]:
    """Rows as lists of piece numbers; no row holds more than `row_tokens`."""
    rows: list[list[int]] = []
    free = Capacities(row_tokens)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = free.take(lengths[piece]) or (row_tokens, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > lengths[piece]:
            free.add(room - lengths[piece], row)
    return rows


def pack(encoded: DataFrame, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Pack ``token_ids`` of documents; one row per packed row.

    ``input_ids`` holds the row's ids and ``position_ids`` their positions,
    which start again from 0 with each piece; both are little-endian uint32.
    Piece i spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and is the part of
    document ``doc_ids[i]`` from token ``doc_offsets[i]`` on, so that every
    document can be put together again.  Both have `row_tokens` places in every row,
    with zeros after the last piece, where ``cu_seqlens`` ends.

    Documents without tokens take no room and do not appear.  Rows that repeat
    a document are packed again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple[int, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                for start in range(0, len(ids), row_tokens):
                    piece = ids[start:start + row_tokens]
                    pieces.append((doc, start, piece.astype("<u4")))
                    held += len(piece)
                    if held >= BLOCK_TOKENS:
                        yield _rows(pieces, row_tokens)
                        pieces, held = [], 0
        if pieces:
            yield _rows(pieces, row_tokens)

    return encoded.select("doc_id", "token_ids").mapInArrow(run, SCHEMA)


def _rows(pieces: list[tuple[int, int, np.ndarray]], row_tokens: int) -> pa.RecordBatch:
    out: dict[str, list] = {"doc_ids": [], "doc_offsets": [], "cu_seqlens": [], "input_ids": [], "position_ids": []}
    for row in best_fit([len(ids) for _, _, ids in pieces], row_tokens):
        docs, offsets, ids = zip(*(pieces[i] for i in row))
        out["doc_ids"].append(docs)
        out["doc_offsets"].append(offsets)
        out["cu_seqlens"].append(np.cumsum([0, *map(len, ids)]).tolist())
        padding = np.zeros(row_tokens - sum(map(len, ids)), "<u4")
        out["input_ids"].append(np.concatenate([*ids, padding]).tobytes())
        out["position_ids"].append(np.concatenate([*(np.arange(len(x), dtype="<u4") for x in ids), padding]).tobytes())
    kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))


def encode_quickly(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and ``token_ids``, an array of int, for every row.

    The ids are those of `byte_bpe.encode_texts`, but a compiled encoder finds
    them in less than half the time.  It gives up on very long runs of white
    space; such texts go to the encoder of this library.  Null texts are empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {token: rank for rank, token in shared.value.tokens.items()}
        compiled = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        patient = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some, ids = batch.slice(start, 1000), []
                for text in some.column(1):
                    text = text.as_py() or ""
                    try:
                        ids.append(compiled.encode_to_numpy(text, disallowed_special=()).view(np.int32))
                    except ValueError:
                        patient = patient or Encoder(shared.value)
                        ids.append(np.frombuffer(patient.encode(text), np.int32))
                column = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([some.column(0), column], names=["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of byte-level BPE ids."""
    return pack(encode_quickly(read_table(spark, root, "documents"), default_vocabulary()))
