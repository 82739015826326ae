"""Remove every byte that lies in a long string found elsewhere in the corpus.

Each string of ``SPAN`` bytes has an anchor: of the pieces in it that are half as
long, the one with the least hash.  Equal strings have equal anchors at equal
places, so only the surroundings of anchors that occur again need a closer
look: the stretch of text whose strings have that anchor.  Surroundings that are
equal as a whole are repeated throughout.  Where they differ, a suffix array over
the distinct surroundings of an anchor shows which strings still occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.suffix_groups import suffix_array
from tidemark.llm.tables import keeps_only_result, read_table, stored

SPAN, ANCHOR = 200, 100
REACH = SPAN - ANCHOR  # how far a string may begin before its anchor
# Distinct surroundings that one suffix array covers; those of more frequent
# anchors are first told apart by their strings.
MOST_SORTED = 200

_TABLE = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]


def _over(values: np.ndarray, width: int, join) -> np.ndarray:
    """Combine each `width` neighbours by `join`, for which overlaps do no harm."""
    step = 1
    while step * 2 <= width:
        values = join(values[:-step], values[step:])
        step *= 2
    return join(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a text's anchors: positions, hashes, and the bytes before and after each in its surroundings."""
    if len(raw) < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h, step = _TABLE[np.frombuffer(raw, np.uint8)], 1
    for times in _STEPS[:ANCHOR.bit_length() - 1]:
        h = h[:-step] * times + (h[step:] ^ (h[step:] >> np.uint64(29)))
        step *= 2
    h = h[:len(h) - (ANCHOR - step)] * _STEPS[6] + h[ANCHOR - step:]
    h = (h ^ (h >> np.uint64(32))) * _STEPS[1]
    h ^= h >> np.uint64(29)
    least = _over(h, REACH + 1, np.minimum)
    # A piece is an anchor if it is the least of any string around it.
    edge = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_over(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == h)
    near = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, h, edge]), REACH)
    before, after = (np.concatenate([_until_less(near[some + skip][:, ::way], h[some])
                                     for some in np.split(at, range(5000, len(at), 5000))])
                     for skip, way in ((0, -1), (REACH + 1, 1)))
    return at, h[at], before, after + ANCHOR


def _until_less(rows: np.ndarray, than: np.ndarray) -> np.ndarray:
    """For each row, how many values stand before the first that is less."""
    less = rows < than[:, None]
    return np.where(less.any(axis=1), less.argmax(axis=1), rows.shape[1])


def _agreement(parts: list[bytes]) -> np.ndarray:
    """For each string of at most REACH bytes, the longest start that it shares with another."""
    order = np.array(sorted(range(len(parts)), key=parts.__getitem__))
    rows = np.array([parts[i] for i in order], f"S{REACH}").view(np.uint8).reshape(-1, REACH)
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), REACH)
    most = np.zeros(len(parts), np.int64)
    most[order] = np.maximum(np.append(shared, 0), np.append(0, shared))
    return np.minimum(most, [len(x) for x in parts])


def repeated_strings(texts: list[bytes], leads: list[int], copies: list[int]) -> list[list[int]]:
    """Where strings of SPAN bytes start in each text that occur again around the anchor.

    `leads` tells where the anchor is in each text.  In periodic text, anchors
    are so close that their surroundings share strings.  Only equal strings at
    equal distance from the anchor are therefore sure to be two.  The anchor
    thus counts as one symbol, and of a text only the bytes next to it are
    sorted that any other text shares.
    """
    out = [list(range(len(t) - SPAN + 1)) if n > 1 else [] for t, n in zip(texts, copies)]
    before = _agreement([t[:k][::-1] for t, k in zip(texts, leads)])
    after = _agreement([t[k + ANCHOR:] for t, k in zip(texts, leads)])
    likely = np.flatnonzero(before + after >= REACH).tolist()
    if all(copies[i] > 1 for i in likely):
        return out
    symbols, start_of = [], []
    for i in likely:
        text, lead = texts[i], leads[i]
        start_of.append(len(symbols))
        symbols += [b + 2 for b in text[lead - before[i]:lead]]
        symbols.append(258)
        symbols += [b + 2 for b in text[lead + ANCHOR:lead + ANCHOR + after[i]]]
        symbols.append(1)
    symbols.append(0)
    order = np.array(suffix_array(symbols))
    owner = np.searchsorted(start_of, order, side="right") - 1
    skipped = order - np.array(start_of)[owner]
    whole = skipped <= (before + after)[likely][owner] - REACH
    owner = np.array(likely)[owner[whole]]
    lead = before[owner] - skipped[whole]
    starts = np.array(leads)[owner] - lead
    found = zip(owner.tolist(), starts.tolist(), lead.tolist())
    for _, same in groupby(found, key=lambda x: (x[2], texts[x[0]][x[1]:x[1] + SPAN])):
        alike = list(same)
        if len(alike) > 1:
            for i, start, _ in alike:
                if copies[i] == 1:
                    out[i].append(start)
    return out


def _spans(starts: list[int]) -> list[int]:
    """What strings with these starts cover: start and end of each stretch in one number."""
    found = np.array(sorted(starts), np.int64)
    cut = np.flatnonzero(np.diff(found) > 1)
    return (found[np.concatenate([[0], cut + 1])] << 32 | found[np.concatenate([cut, [-1]])] + SPAN).tolist()


KEY = ["doc_id", "version"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a ``version`` that tells rows of one ``doc_id`` with different texts apart."""
    twice = stored(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "doc_id", F.lit(True).alias("again")), "repeats")
    version = F.when(F.col("again"), F.xxhash64("text")).otherwise(F.lit(0))
    return docs.join(twice, "doc_id", "left").withColumn("version", version).drop("again")


@keeps_only_result
def repeated_spans(docs: DataFrame) -> DataFrame:
    """For each text that holds repeated strings, where they start and end: an array ``spans``.

    `docs` has ``doc_id``, ``version`` and ``text``.  A span holds its start in the high 32
    bits and its end in the low ones.  Spans may overlap.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in range(0, len(frame), 500):
                some, parts, contexts = frame.iloc[k:k + 500], [], []
                for text in some["text"]:
                    raw = text.encode()
                    at, h, before, after = anchors(raw)
                    start, end = at - before, at + after
                    parts.append((start, before, end - start, h.view(np.int64)))
                    contexts += [xxhash.xxh3_64_intdigest(raw[i:j], lead)
                                 for i, j, lead in zip(start.tolist(), end.tolist(), before.tolist())]
                sizes = [len(part[0]) for part in parts]
                start, lead, size, anchor = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({
                    "doc_id": some["doc_id"].to_numpy().repeat(sizes), "version": some["version"].to_numpy().repeat(sizes),
                    "start": start, "lead": lead, "size": size, "anchor": anchor,
                    "context": np.array(contexts, np.uint64).view(np.int64)})

    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long"
    found = stored(docs.select(*KEY, "text").where(F.octet_length("text") >= SPAN).mapInPandas(
        find, f"{key}, start int, lead short, size short, anchor long, context long"), "repeats")
    again = (found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("x"),
                                         F.max("context").alias("y"))
             .where("n > 1").select("anchor", F.expr("x <> y").alias("mixed")))
    # Each anchor is listed once in `again`, so hashing that side saves sorting all anchors.
    marked = stored(found.join(again.hint("shuffle_hash"), "anchor"), "repeats")
    kinds = stored(marked.where("mixed").groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*KEY, "start", "lead", "size")).alias("first")), "repeats")
    runs = stored(_told_apart(kinds, docs), "repeats")

    # A span has its start in the high half of a number and its end in the low one: this moves both.
    moved = F.col("start").cast("long") * ((1 << 32) + 1)
    whole = marked.where("not mixed").select(*KEY, (moved + F.col("size")).alias("span"))
    partly = marked.where("mixed").join(runs, ["anchor", "context"]).select(
        *KEY, moved.alias("moved"), F.explode("runs").alias("run")).select(*KEY, (F.col("moved") + F.col("run")).alias("span"))
    return whole.unionAll(partly).groupBy(*KEY).agg(F.collect_list("span").alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    Each byte goes that a string of SPAN bytes covers which also starts anywhere
    else in `docs`, in the same text included.  ``n_spans`` counts the runs of
    removed bytes and ``kept`` holds the other bytes.  Null texts count as
    empty, and texts shorter than SPAN stay whole.  Rows may share a ``doc_id``; a
    repeated row repeats every string of its text.  An empty table gives no rows.
    """
    keyed = _keyed(docs.select("doc_id", "text"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [_cut((text or "").encode(), spans) for text, spans in zip(frame["text"], frame["spans"])]
            yield pd.DataFrame({"doc_id": frame["doc_id"]}).assign(
                **{name: [row[i] for row in rows] for i, name in enumerate(("n_bytes", "n_removed", "n_spans", "kept"))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(repeated_spans(keyed), KEY, "left").select("doc_id", "text", "spans").mapInPandas(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with all its columns, and texts without the strings that `remove_repeats` finds.

    Rows of which nothing is left go; null and empty texts stay.  A cut can split a
    character, and what is left of it becomes a replacement mark.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    keyed = _keyed(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[
        F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(others)]).alias("others")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                texts, spans = batch.column("text").to_pylist(), batch.column("spans")
                for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    texts[i] = _cut(texts[i].encode(), spans[i].values.to_numpy())[3].decode(errors="replace") or None
                left = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), left, batch.column("others")], names=["doc_id", "text", "others"]).filter(
                    pc.or_(left.is_valid(), spans.is_null()))

    joined = keyed.join(repeated_spans(keyed), KEY, "left").select("doc_id", "text", "others", "spans")
    schema = StructType([f for f in joined.schema if f.name in ("doc_id", "text", "others")])
    places = {c: F.col("others")[f"_{i}"] for i, c in enumerate(others)}
    return joined.mapInArrow(cut, schema).select(*[places[c].alias(c) if c in places else F.col(c)
                                                   for c in docs.columns])


def _cut(raw: bytes, spans: np.ndarray | None) -> tuple[int, int, int, bytes]:
    """Length, removed bytes, runs of them, and the bytes outside all spans."""
    if spans is None:
        return len(raw), 0, 0, raw
    spans = np.sort(spans)
    starts, reach = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    # A run begins where a span starts behind all spans before it.
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    begin, stop = starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist()
    kept = b"".join([raw[a:b] for a, b in zip([0, *stop], [*begin, len(raw)])])
    return len(raw), len(raw) - len(kept), len(begin), kept


def _told_apart(kinds: DataFrame, docs: DataFrame) -> DataFrame:
    """For anchors with several surroundings, the repeated strings in each.

    Returns ``anchor``, ``context`` and ``runs``, the spans that they cover, counted from
    the start of the surroundings.
    """
    sizes = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > MOST_SORTED).alias("frequent"))
    wanted = kinds.join(sizes, "anchor").groupBy("first.doc_id", "first.version").agg(
        F.collect_list(F.struct("anchor", "context", "copies", "frequent", "first.start", "first.lead",
                                "first.size")).alias("kinds"))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(k["anchor"], k["context"], k["copies"], k["frequent"], k["lead"],
                     raw[k["start"]:k["start"] + k["size"]])
                    for raw, found in zip((t.encode() for t in frame["text"]), frame["kinds"]) for k in found]
            yield pd.DataFrame(rows, columns=["anchor", "context", "copies", "frequent", "lead", "around"])

    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for anchor, found in zip(frame["anchor"], frame["found"]):
                starts = repeated_strings(*([x[name] for x in found] for name in ("around", "lead", "copies")))
                rows += [(anchor, x["context"], _spans(s)) for x, s in zip(found, starts) if s]
            yield pd.DataFrame(rows, columns=["anchor", "context", "runs"])

    def strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # The distance from the anchor is part of the hash.
            found = [np.fromiter((xxhash.xxh3_64_intdigest(text[i:i + SPAN], lead - i)
                                  for i in range(len(text) - SPAN + 1)), np.uint64, max(0, len(text) - SPAN + 1))
                     for lead, text in zip(frame["lead"], frame["around"])]
            sizes = [len(x) for x in found]
            out = frame[["anchor", "context", "copies"]].loc[frame.index.repeat(sizes)]
            yield out.assign(start=np.concatenate([np.arange(n) for n in sizes]),
                             string=np.concatenate(found).view(np.int64))

    texts = stored(docs.join(wanted, KEY).select("text", "kinds").mapInPandas(
        extract, "anchor long, context long, copies long, frequent boolean, lead long, around binary"), "repeats")
    result = "anchor long, context long, runs array<long>"
    sorted_ = texts.where("not frequent").groupBy("anchor").agg(
        F.collect_list(F.struct("context", "copies", "lead", "around")).alias("found")).mapInPandas(sort, result)

    # A frequent anchor's group could outgrow a task: count its strings instead.
    listed = texts.where("frequent").mapInPandas(
        strings, "anchor long, context long, copies long, start long, string long")
    twice = listed.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    counted = (listed.join(twice, "string").groupBy("anchor", "context")
               .agg(F.collect_list(F.col("start") * ((1 << 32) + 1) + SPAN).alias("runs")))
    return sorted_.unionAll(counted)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated text, as counts and a digest."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
