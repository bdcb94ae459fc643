"""Chat conversations as training text with a loss mask.

A template declares the marks around a turn, which roles may follow which, and
which roles' texts count for the loss. A finite-state machine walks over the
roles of a conversation and says where their order first breaks the template.
The result is a list of text segments, each with a flag for the loss; joined,
they are the formatted text. Marks inside roles and texts are escaped, so the
turns can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``begin`` ROLE ``role_end`` TEXT ``end`` for each turn. Marks start with ``<|``, but for ``role_end`` and what follows ``end``.

    ``after`` maps a state to the roles that may come next; a role is the state
    after its turn. The first state is ``start``; a conversation may stop in any
    of ``final``.
    """

    begin: str = "<|im_start|>"
    role_end: str = "\n"
    end: str = "<|im_end|>"
    between: str = "\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    final: tuple[str, ...] = ("assistant",)
    after: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    """``<|`` as ``<\\|``, and one backslash more wherever some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _first_break(roles: Column, template: ChatTemplate) -> Column:
    """The place (from 0) of the first turn that may not come there; the number of turns if the end comes too early; else null."""
    moves = [f"{state} {role}" for state, roles_ in template.after.items() for role in roles_]
    walked = F.aggregate(
        roles, F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("broken")),
        lambda s, role: F.struct(
            role.alias("state"), (s["at"] + 1).alias("at"),
            F.coalesce(s["broken"], F.when(~F.concat_ws(" ", s["state"], role).isin(moves), s["at"])).alias("broken")))
    return F.coalesce(walked["broken"], F.when(~walked["state"].isin(list(template.final)), walked["at"]))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``segments`` (array of ``text`` and ``loss``),
    ``formatted`` (all segments joined) and ``broken_at`` (null if the roles follow
    the template; the turn's place from 0 where they don't). Conversations that
    break it are formatted all the same; callers filter by ``broken_at``. Turns
    come in order of ``turn``, nulls first, ties by role and text. Null roles and
    texts are empty ones; repeated rows are repeated turns; rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. An empty table
    gives an empty result.
    """
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(1 << 63))).alias("turn"), known("role"), known("text")))).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.begin), _escape_role(t["role"]), F.lit(template.role_end)), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(list(template.loss_roles))),
        segment(F.lit(template.end + template.between), F.lit(False)))))
    return (chats.select("conv_id", segments.alias("segments"), _first_break(F.transform("turns", lambda t: t["role"]), template).alias("broken_at"))
            .select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "broken_at"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, as they were before."""
    parts = F.split(formatted, template.begin.replace("|", r"\|"))
    role = lambda x: F.substring_index(x, template.role_end, 1)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda x: F.struct(
        _unescape_role(role(x)).alias("role"),
        unescape(F.substring_index(F.substr(x, F.length(role(x)) + F.lit(len(template.role_end) + 1)), template.end, 1)).alias("text")))


def chat_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What formatted conversations say when read back: digests of their turns and of all text under the loss mask."""
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (formatted.select("conv_id", "broken_at", read_turns(F.col("formatted"), template).alias("turns"), loss.alias("loss"), F.length("formatted").cast("bigint").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "broken_at"))
