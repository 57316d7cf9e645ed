"""Chat formatting: conversations as one marked-up text with a loss mask.

The turns of a conversation are collected as structs, sorted, and turned into
text by array expressions. Adjacent turns of one role share a header:

    <|role:user|>first text<|and|>second text<|end|><|role:assistant|>answer<|end|>

A text that itself holds a control string is escaped: every ``<|`` becomes
``<\\|`` (and ``<\\|`` becomes ``<\\\\|``, so unescaping is exact). Nothing else in a
text changes. ``%`` and ``|`` in role names are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
AND = "<|and|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; :func:`unescape` restores it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id``: ``text`` and its ``segments``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``segments`` are the consecutive pieces of ``text`` as (text, loss); the
    pieces with ``loss`` are exactly the trained roles' escaped texts. Turns are
    ordered by number, then role, then text, nulls first; a repeated row is a turn of
    its own. A null role or text counts as empty, a null conv_id is a conversation
    of its own, and an empty table gives an empty result.
    """
    rows = turns.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"),
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(t: Column, i: Column) -> Column:
        no = F.lit(False)
        follows = F.coalesce(F.get("turns", i - 1)["role"] == t["role"], no)
        goes_on = F.coalesce(F.get("turns", i + 1)["role"] == t["role"], no)
        head = F.when(follows, F.lit(AND)).otherwise(F.concat(F.lit("<|role:"), _role_out(t["role"]), F.lit("|>")))
        return F.array(
            piece(head, no),
            piece(escape(t["text"]), t["role"].isin(*trained_roles)),
            piece(F.when(goes_on, F.lit("")).otherwise(F.lit(END)), no),
        )

    out = sorted_turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return out.select("conv_id", F.array_join(F.col("segments.text"), "").alias("text"), "segments")


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), exactly as they went in."""
    blocks = F.filter(F.split(text, r"<\|end\|>"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        role = _role_in(F.regexp_extract(block, r"^<\|role:([^|]*)\|>", 1))
        body = F.regexp_replace(block, r"^<\|role:[^|]*\|>", "")
        return F.transform(F.split(body, r"<\|and\|>"), lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the result.

    Per conv_id: n_turns, turns_sha256 (role, newline, text, newline per turn),
    loss_chars, loss_sha256 and formatted_chars; lengths in code points.
    """
    back = format_conversations(turns).select(
        "conv_id",
        parse_turns(F.col("text")).alias("turns"),
        trained_text(F.col("segments")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
