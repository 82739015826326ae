"""Masking of identifiers, compared with searching each text for each one in turn."""

import random

import regex

from conftest import data_dir
from tidemark.operators.masking import mask_identifiers
from tidemark.plans.masked_text import IDENTIFYING, mask_free_text
from tidemark.plans.run import MineAudit


def plain_mask(text, identifiers):
    """Try all identifiers as one pattern, longest first."""
    names = sorted({i for i in identifiers if i and len(i) >= 3}, key=len, reverse=True)
    if not names:
        return text, 0
    edge = r"[\p{L}\p{Nd}]"
    return regex.subn(f"(?<!{edge})(?:{'|'.join(map(regex.escape, names))})(?!{edge})", "[REDACTED]", text,
                      flags=regex.IGNORECASE)


def test_masks_equal_one_large_pattern(spark):
    # Made-up names, numbers and addresses; some contain others or have signs at their ends.
    rng = random.Random(9)
    names = ["Ann Lee", "Ann Lee-Roy", "Lee", "Bo", "OP12", "op123", "+61 400 1", "61 400 1", "a.b@c.example", "ÉVA Ö",
             "J. R.", "---", "(x1)", None, "Ann Lee", "Lee Ann Lee"]
    parts = [n for n in names if n] + [" ", " ", ", ", "\n", "x", "é", "9", "-", "ann", "LEE", "[REDACTED]"]
    texts = [None, "", "Lee", "Leeds Lee's"] + ["".join(rng.choice(parts) for _ in range(rng.randrange(30)))
                                                for _ in range(500)]
    texts = [t if t is None or rng.random() < 0.7 else t.upper() for t in texts]
    table = spark.createDataFrame([("s", i, t) for i, t in enumerate(texts)], "source string, at long, text string")
    for some in (names, []):
        got = mask_identifiers(table, spark.createDataFrame([(n,) for n in some], "name string")).collect()
        assert {r["at"]: (r["masked_text"], r["n_masked"]) for r in got} == {
            i: (None, 0) if t is None else plain_mask(t, some) for i, t in enumerate(texts)}
        assert len(got) == len(texts)


def test_reports_and_notes_name_nobody(spark):
    root = data_dir("odd")
    run, people = MineAudit.for_root(spark, root), set()
    for table, columns in IDENTIFYING.items():
        for row in run.loaded(table).select(*columns).collect():
            people |= {v.strip() for v in row if v is not None}
    texts = {("safety_observations", r["row_no"]): r["Description"]
             for r in run.audit("safety_observations").annotated.collect()}
    texts |= {("review_log", r["review_id"]): r["Note"] for r in spark.read.parquet(f"{root}/review_log.parquet").collect()}
    got = {(r["source"], r["text_id"]): (r["masked_text"], r["n_masked"]) for r in mask_free_text(spark, root).collect()}
    assert got == {k: plain_mask(t, people) for k, t in texts.items() if t is not None}
    assert sum(n for _, n in got.values()) > 20
