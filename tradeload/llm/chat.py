"""Chat formatting: turns become marked text with a loss flag on every segment.

A ``ChatTemplate`` declares the marks, the trained roles and which role may
follow which.  Formatting is reversible: marks that occur inside a turn's text
are broken up by an escape, and ``read_turns`` restores the turns exactly.
Everything runs as Spark column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``head + role + ": " + text + end``.

    ``names`` spells the known roles; other roles are written as they are.
    ``moves`` gives the roles that may follow each state, which is the last
    turn's role or ``start``; ``final`` the states a conversation may stop in.
    """

    head: str = "### "
    end: str = " </turn>\n"
    names: dict[str, str] = field(
        default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"}
    )
    trained: tuple[str, ...] = ("assistant",)
    moves: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        end = self.end.strip()
        if len(end) < 2 or end[0] in end[1:] or "\\" in self.head + self.end or len(self.head.strip()) < 2:
            raise ValueError("marks need two characters and no backslash; the end mark must not repeat its first")


def escape(text: Column, *marks: str) -> Column:
    """Double every backslash, then put ``\\-`` behind the first character of each mark."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    for mark in marks:
        first, rest = re.escape(mark[0]), re.escape(mark[1:])
        text = F.regexp_replace(text, f"({first})(?={rest})", r"$1\\-")
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(?:(\\)|-)", "$1")


def _role_name(role: Column, template: ChatTemplate) -> Column:
    name = escape(role, template.head.strip(), template.end.strip(), ": ")
    # A foreign role spelled like a known role's name stays distinct from it.
    name = F.when(role.isin(*template.names.values()), F.concat(F.lit("\\-"), role)).otherwise(name)
    for known, spelled in template.names.items():
        name = F.when(role == known, F.lit(spelled)).otherwise(name)
    return name


def _valid(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine over an array of roles."""

    def move(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for source, targets in template.moves.items():
            allowed = allowed | ((state == source) & role.isin(*targets))
        return F.when(allowed, role).otherwise(F.lit(INVALID))

    return F.aggregate(roles, F.lit(START), move).isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted, valid``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are ordered by ``turn``; equal numbers by role, then text, so that
    repeated rows all stay, in a fixed order.  A null role or text counts as
    empty; turns without a ``conv_id`` form one conversation.  ``segments`` is
    an array of ``(text, loss)`` whose texts joined give ``formatted``;
    ``valid`` tells whether the roles follow the template's moves.  Invalid
    conversations are formatted all the same.  An empty table gives no rows.
    """
    template = template or ChatTemplate()
    empty = F.lit("")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    rows = rows.select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            "text",
            F.array(
                F.struct(
                    F.concat(F.lit(template.head), _role_name(F.col("role"), template), F.lit(": ")).alias("text"),
                    F.lit(False).alias("loss"),
                ),
                F.struct(
                    escape(F.col("text"), template.head.strip(), template.end.strip()).alias("text"),
                    F.col("role").isin(*template.trained).alias("loss"),
                ),
                F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
            ).alias("segments"),
        ).alias("row"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return grouped.select(
        "conv_id",
        F.flatten("rows.segments").alias("segments"),
        F.array_join(F.flatten("rows.segments")["text"], "").alias("formatted"),
        _valid(F.col("rows.role"), template).alias("valid"),
    )


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns in a formatted text, as an array of ``(role, text)``."""
    template = template or ChatTemplate()
    pieces = F.split(formatted, re.escape(template.end))
    pieces = F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(0)))
    pattern = f"(?s)^{re.escape(template.head)}(.*?): (.*)$"

    def read(piece: Column) -> Column:
        name = F.regexp_extract(piece, pattern, 1)
        role = unescape(name)
        for known, spelled in template.names.items():
            role = F.when(name == spelled, F.lit(known)).otherwise(role)
        return F.struct(role.alias("role"), unescape(F.regexp_extract(piece, pattern, 2)).alias("text"))

    return F.transform(pieces, read)


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Digests of the turns and of the trained text, read back from the formatted output.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, valid``.  Comparing them with digests of the source shows
    that formatting lost nothing.
    """
    restored = format_conversations(turns, template).select(
        "conv_id",
        "valid",
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return restored.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
