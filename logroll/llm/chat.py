"""Format conversations as training text, with a flag for what the loss counts.

A template declares the marks around a turn, which roles are learned and which role may
follow which.  A state machine over the roles checks the order of turns.  The result is a list of segments, each with
its loss flag; joined, they are the training text.  Control strings inside
texts are broken up with a backslash, so the text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` role ``middle`` text ``close`` make a turn; ``follows`` maps a state to the roles that may come next.

    The state is the role of the turn before, or ``start``.  ``final`` lists the roles a
    conversation may end with.
    """

    open: str = "### "
    middle: str = ": "
    close: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for mark in (self.open, self.close):
            if len(mark) < 2 or "\\" in mark or any(mark.startswith(mark[i:]) for i in range(1, len(mark))):
                raise ValueError(f"a turn mark needs two characters, no backslash and no end that repeats its start: {mark!r}")
        if not self.middle or re.search(r"[\\%+\w.*-]", self.middle):
            raise ValueError("the mark after a role must be of characters that encoded roles never have")


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double every backslash, and put one after the first character of each mark."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    starts = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:].rstrip())})" for m in (template.open, template.close))
    return F.regexp_replace(doubled, f"({starts})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _order_error(roles: Column, template: ChatTemplate) -> Column:
    """Number of the first turn whose role may not stand there, the number of turns if the end is missing, or null."""
    allowed = F.array(*(F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles))
    step = F.aggregate(
        roles,
        F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("wrong")),
        lambda m, role: F.struct(
            role.alias("state"),
            (m["at"] + 1).alias("at"),
            F.when(m["wrong"].isNull() & ~F.array_contains(allowed, F.concat(m["state"], F.lit("\n"), role)), m["at"]).otherwise(m["wrong"]).alias("wrong"),
        ),
    )
    return F.coalesce(step["wrong"], F.when(~step["state"].isin(*template.final), step["at"]))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row for each ``conv_id`` of ``conv_id, turn, role, text``: its segments and its whole text.

    Columns: ``conv_id``; ``segments``, a list of ``text`` and ``loss``; ``formatted``, the segments joined; and ``order_error``,
    the number (from 0) of the turn that breaks the template's order, or null for a valid conversation.
    Turns stand by ``turn`` with ties by role and text, repeated rows included; null turns come first.  A null role or text is
    empty, and rows with a null ``conv_id`` make one conversation.  Roles are percent-encoded, so any role can be read back.
    """
    template = template or ChatTemplate()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), escape(text, template).alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.open), F.url_encode(t["role"]), F.lit(template.middle)), F.lit(False)),
                segment(t["text"], t["role"].isin(*template.learned)),
                segment(F.lit(template.close), F.lit(False)),
            ),
        )
    )
    return grouped.select("conv_id", segments.alias("segments"), _order_error(F.col("turns.role"), template).alias("order_error")).withColumn(
        "formatted", F.array_join("segments.text", "")
    )


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The ``role`` and ``text`` of every turn, read back from formatted text."""
    template = template or ChatTemplate()
    parts = F.split(formatted, re.escape(template.close))
    head, middle = len(template.open), template.middle
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            F.url_decode(F.substring_index(F.substr(p, F.lit(head + 1)), middle, 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, middle) + F.lit(len(middle)))).alias("text"),
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text that the loss counts, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_report(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Checksums of every formatted conversation, read back from the formatted text and its loss flags.

    They show that formatting lost nothing: ``turns_sha256`` covers all roles and texts, ``loss_sha256``
    the text that is learned.
    """
    out = format_conversations(turns, template).select("*", read_turns(F.col("formatted"), template).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "order_error",
    )
