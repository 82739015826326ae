"""Hide every known identifier that occurs in free text.

The identifiers grow with the data, so they are neither broadcast nor compiled
into one pattern.  Each text offers the stretches of words that an identifier could
be, and an equi-join tells which ones are.  A bit filter of fixed size, built from all
identifiers, first drops nearly all other stretches before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASK = "[REDACTED]"
LEAST_CHARS = 3
FILTER_BITS = 1 << 27  # 16 MB, whatever the number of identifiers

_WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.lower().encode("utf-8", "surrogatepass"))


def _core(identifier: str) -> tuple[int, int, int]:
    """Where an identifier's first word begins, its last one ends, and how many it has.

    One without words is all core; minus its length then stands for the number.
    """
    words = [m.span() for m in _WORD.finditer(identifier)]
    return (words[0][0], words[-1][1], len(words)) if words else (0, len(identifier), -len(identifier))


def _stretches(text: str, shapes: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of all stretches with as many words as some identifier has."""
    words = [m.span() for m in _WORD.finditer(text)]
    for shape in shapes:
        if shape > 0:
            yield from ((words[i][0], words[i + shape - 1][1]) for i in range(len(words) - shape + 1))
        else:
            gaps = zip([0, *(end for _, end in words)], [*(start for start, _ in words), len(text)])
            yield from ((i, i - shape) for a, b in gaps for i in range(a, b + shape + 1))


def _stands_alone(text: str, start: int, end: int) -> bool:
    return not (start > 0 and _WORD.match(text[start - 1]) or end < len(text) and _WORD.match(text[end]))


def _masked(text: str, found: list[tuple[int, str]]) -> tuple[str, int]:
    """Replace, from left to right, the longest identifier at each place.

    `found` pairs the start of a core with an identifier that has it.
    """
    places = []
    for at, identifier in found:
        start = at - _core(identifier)[0]
        end = start + len(identifier)
        if start >= 0 and text[start:end].lower() == identifier.lower() and _stands_alone(text, start, end):
            places.append((start, -end))
    out, done, count = [], 0, 0
    for start, end in sorted(places):
        if start >= done:
            out += [text[done:start], MASK]
            done, count = -end, count + 1
    return "".join([*out, text[done:]]), count


def mask_identifiers(texts: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Add ``masked_text`` and ``n_masked`` to `texts`, in place of ``text``.

    `identifiers` has one column of text; values under 3 characters and nulls don't
    count, and repeated ones count once.  An identifier occurs where the text equals it
    in any case, with no letter or digit directly before or after.  All other characters
    stay.  Null texts stay null with 0 masked.  The other columns of `texts` must tell its
    rows apart.
    """
    spark, names = texts.sparkSession, [c for c in texts.columns if c != "text"]
    keys = [f"_k{i}" for i in range(len(names))]  # whatever they are called, they clash with nothing
    texts = texts.select(*[F.col(c).alias(k) for c, k in zip(names, keys)], "text")

    def prepare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = [v for v in frame.iloc[:, 0] if v is not None and len(v) >= LEAST_CHARS]
            cores = [_core(v) for v in values]
            found = np.array([_key(v[a:b]) for v, (a, b, _) in zip(values, cores)], np.uint64)
            yield pd.DataFrame({"identifier": values, "shape": np.array([n for *_, n in cores], np.int32),
                                "key": found.view(np.int64)})

    known = identifiers.distinct().mapInPandas(prepare, "identifier string, shape int, key long")
    bit = F.pmod(F.col("key"), F.lit(FILTER_BITS))
    words = known.groupBy(F.floor(bit / 64).alias("word"), "shape").agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(pmod(key, {FILTER_BITS}) % 64))")).alias("bits")).toPandas()
    likely = np.zeros(FILTER_BITS // 64, np.int64)
    np.bitwise_or.at(likely, words["word"].to_numpy(np.int64), words["bits"].to_numpy(np.int64))
    shapes, shared = sorted(set(words["shape"].tolist())), spark.sparkContext.broadcast(likely)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, text in zip(range(len(frame)), frame["text"]):
                places = list(_stretches(text or "", shapes))
                if not places:
                    continue
                found = np.array([_key(text[a:b]) for a, b in places], np.uint64)
                place = found.view(np.int64) % FILTER_BITS
                hit = np.flatnonzero(shared.value[place >> 6] >> (place & 63) & 1)
                if len(hit):
                    yield frame.iloc[[row] * len(hit)][keys].assign(
                        at=[places[i][0] for i in hit], key=found[hit].view(np.int64))

    row = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema.fields if f.name != "text")
    found = texts.mapInPandas(search, f"{row}, at int, key long").join(known.select("identifier", "key"), "key")
    per_text = found.groupBy(*keys).agg(F.collect_list(F.struct("at", "identifier")).alias("found"))

    def mask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = [_masked(text, [(f["at"], f["identifier"]) for f in some])
                    for text, some in zip(frame["text"], frame["found"])]
            yield frame[keys].assign(masked_text=[t for t, _ in done], n_masked=[n for _, n in done])

    joined = texts.join(per_text, keys, "left")
    clean = joined.where("found is null").select(*keys, F.col("text").alias("masked_text"), F.lit(0).alias("n_masked"))
    masked = joined.where("found is not null").mapInPandas(mask, f"{row}, masked_text string, n_masked int")
    return clean.unionAll(masked).withColumnsRenamed(dict(zip(keys, names)))
