"""Chat formatting: a state machine over roles and a declarative template.

A template names the strings that mark a turn, the roles whose text counts
towards the loss, and which role may follow which. Conversations become text
segments, each with a loss flag; joined in order the segments are the
formatted conversation. Control strings inside roles and texts are escaped, so
``read_chats`` gets every turn back exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ERROR = "(start)", "(error)"
ESCAPE = "\\"
#: What stands behind the escape character for the first, second and third control string.
CODES = ("t", "x", "e")


@dataclass(frozen=True)
class ChatTemplate:
    """``turn + role + text_mark + text + end`` per turn; ``follows`` maps a state to the roles allowed next."""

    turn: str = "<|turn|>"
    text_mark: str = "<|text|>"
    end: str = "<|end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self) -> None:
        marks = self.controls
        if any(not m or ESCAPE in m or m.startswith(CODES) for m in marks):
            raise ValueError("control strings must hold text, no backslash, and not begin with the letter of a code")
        if any(a in b for i, a in enumerate(marks) for j, b in enumerate(marks) if i != j) or any(
            b.startswith(a[k:]) for a in marks for b in marks for k in range(1, len(a))
        ):
            raise ValueError("control strings must not overlap, or a text's edge could complete one")

    @property
    def controls(self) -> tuple[str, str, str]:
        """The strings that must not occur inside a role or text as they are."""
        return self.turn, self.text_mark, self.end.strip() or self.end


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash, then put a backslash code in place of each control string."""
    out = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    for mark, code in zip(template.controls, CODES, strict=True):
        out = F.replace(out, F.lit(mark), F.lit(ESCAPE + code))
    return out


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Undo ``escape``: between doubled backslashes, codes become control strings again."""

    def decoded(part: Column) -> Column:
        for mark, code in zip(template.controls, CODES, strict=True):
            part = F.replace(part, F.lit(ESCAPE + code), F.lit(mark))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), decoded), ESCAPE)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id, valid_order, segments, formatted``.

    Turns are taken by turn number, nulls first, ties by role and text; repeated
    rows count as turns of their own. A null role or text is empty. Each segment
    is a struct of ``text`` and ``loss``. ``valid_order`` is false if the state
    machine meets a role it doesn't allow; such a conversation is formatted all
    the same. Other columns are ignored.
    """
    template = template or ChatTemplate()
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("t"),
    )
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])

    def step(state: Column, t: Column) -> Column:
        return F.when(F.array_contains(allowed, F.concat(state, F.lit("\n"), t["role"])), t["role"]).otherwise(ERROR)

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.turn), escape(t["role"], template), F.lit(template.text_mark))
        return F.array(
            segment(opening, F.lit(False)),
            segment(escape(t["text"], template), t["role"].isin(*template.loss_roles)),
            segment(F.lit(template.end), F.lit(False)),
        )

    return (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select(
            "conv_id",
            (F.aggregate("turns", F.lit(START), step) != ERROR).alias("valid_order"),
            F.flatten(F.transform("turns", segments)).alias("segments"),
        )
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    )


def read_chats(formatted: DataFrame, template: ChatTemplate | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read turns and loss texts back from ``format_chats``: ``conv_id, turns, loss_text``.

    ``keep`` names further columns of ``formatted`` to return.
    """
    template = template or ChatTemplate()

    def turn_of(part: Column) -> Column:
        inner = F.substring(part, F.lit(1), F.length(part) - len(template.end))
        return F.struct(
            unescape(F.substring_index(inner, template.text_mark, 1), template).alias("role"),
            unescape(F.substring_index(inner, template.text_mark, -1), template).alias("text"),
        )

    parts = F.split("formatted", "\\Q" + template.turn + "\\E")
    losses = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template))
    return formatted.select(
        "conv_id",
        F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn_of).alias("turns"),
        F.array_join(losses, "").alias("loss_text"),
        *keep,
    )
