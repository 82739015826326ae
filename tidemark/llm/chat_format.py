"""Format conversations as training text with a loss mask, in Spark expressions only.

A conversation becomes one string of blocks::

    <s>role<m>text<m>text</s><s>role<m>text</s>

Adjacent turns of one role share a block, separated by ``<m>``.  Control
strings inside roles and texts, including those of common instruction
templates, get a backslash after their first character.  Any backslashes that
already stand there are kept, so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<s>", "<m>", "</s>"
# What follows the first character of a control string.
_REST = r"(/?s>|m>|/?INST\]|/?<SYS>>|</SYS>>)"
# Turns aggregated in one array; longer conversations are put together from such parts.
TURNS_PER_PART = 64


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def _lead(previous_role: Column, role: Column) -> Column:
    """What stands between two texts: a separator, or a new block."""
    return F.when(previous_role == role, F.lit(NEXT)).otherwise(
        F.concat(F.lit(CLOSE + OPEN), role, F.lit(NEXT)))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    `turns` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``loss_spans`` lists start (from 1) and length, in characters of
    ``formatted``, of each text of `loss_role`: the part a model learns from.

    Null roles and texts count as empty.  Rows go by turn, then role, then
    text, null turns first; repeated rows all stay.  Rows without a
    ``conv_id`` form one conversation.  An empty table gives an empty result.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"))
    part = F.floor(F.col("turn") / TURNS_PER_PART).alias("part")
    span = "array<struct<start:int,length:int>>"

    def add(done: Column, turn: Column) -> Column:
        lead = F.when(done["role"].isNull(), F.lit("")).otherwise(_lead(done["role"], turn["role"]))
        start = done["chars"] + F.length(lead)
        spans = F.when(turn["role"] == loss_role, F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), F.length(turn["text"]).alias("length"))))).otherwise(done["spans"])
        return F.struct(turn["role"].alias("role"), F.concat(done["body"], lead, turn["text"]).alias("body"),
                        (start + F.length(turn["text"])).alias("chars"), spans.alias("spans"))

    nothing = F.struct(F.lit(None).cast("string").alias("role"), F.lit("").alias("body"),
                       F.lit(0).alias("chars"), F.array().cast(span).alias("spans"))
    parts = (rows.groupBy("conv_id", part)
             .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
             .select("conv_id", "part", F.col("turns")[0]["role"].alias("first_role"),
                     F.aggregate("turns", nothing, add).alias("merged"))
             .select("conv_id", "part", "first_role", "merged.*"))

    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "part", "first_role", "role", "body", "chars", "spans"))).alias("parts"))
    joined = whole.withColumn("leads", F.transform("parts", lambda p, i: F.when(
        i == 0, F.concat(F.lit(OPEN), p["first_role"], F.lit(NEXT))).otherwise(
        _lead(F.get("parts", i - 1)["role"], p["first_role"]))))
    # Where each part's body starts, then the spans moved there.
    starts = F.aggregate(
        F.arrays_zip("leads", F.transform("parts", lambda p: p["chars"]).alias("chars")),
        F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("starts")),
        lambda done, p: F.struct(
            (done["next"] + F.length(p["leads"]) + p["chars"]).alias("next"),
            F.concat(done["starts"], F.array(done["next"] + F.length(p["leads"]))).alias("starts")),
        lambda done: done["starts"])
    return joined.withColumn("starts", starts).select(
        "conv_id",
        F.concat(F.array_join(F.transform("parts", lambda p, i: F.concat(F.get("leads", i), p["body"])), ""),
                 F.lit(CLOSE)).alias("formatted"),
        F.flatten(F.transform("parts", lambda p, i: F.transform(p["spans"], lambda s: F.struct(
            (s["start"] + F.get("starts", i)).alias("start"), s["length"].alias("length"))))
        ).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    inner = F.substring(formatted, F.lit(len(OPEN) + 1),
                        F.length(formatted) - len(OPEN) - len(CLOSE))
    blocks = F.transform(F.split(inner, CLOSE + OPEN, -1), lambda b: F.split(b, NEXT, -1))
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.slice(b, F.lit(2), F.size(b) - 1),
        lambda text: F.struct(unescape(b[0]).alias("role"), unescape(text).alias("text")))))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the output back and return one digest row for each.

    The digests let a training run verify that formatting lost or changed
    nothing: ``turns_sha256`` covers role and text of every turn, each followed
    by a line break, and ``loss_sha256`` the text under the loss mask.
    """
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
