"""Chat transcripts for training, rebuilt from the logs of conversations.

A log holds one row for everything that happened to a message: text that was
streamed in, an edit, an answer that was generated anew. Folding these events
gives the final messages, which are then written with marks around each turn.
All work is done by DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|text|>", "<|end|>"
#: Strings that chat tokenizers read as marks. Inside a text or a role a backslash is put after their first character.
CONTROLS = (START, BODY, END, "<s>", "</s>", "[INST]", "[/INST]")
#: Events that add to a message, and those that replace what it said before.
ADDS, REPLACES = ("delta",), ("edit", "regenerate")


def _after_first(behind: str) -> str:
    """A pattern for the place after the first character of each control string, with backslashes or none in it."""
    rest = {c[0]: "|".join(re.escape(d[1:]) for d in CONTROLS if d[0] == c[0]) for c in CONTROLS}
    return "|".join(rf"(?<={re.escape(first)}){behind}(?=\\*(?:{others}))" for first, others in rest.items())


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, _after_first(""), r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _after_first(r"\\"), "")


def final_messages(events: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What every message of a log says in the end: ``(conversation, first, role, text)``.

    ``events`` has the columns ``id_col``, ``message``, ``sequence``, ``kind``,
    ``role`` and ``text``. A ``delta`` adds its text to the message, an ``edit``
    or ``regenerate`` replaces all of it; other kinds change nothing. Events of
    equal sequence follow in the order of kind, role and text, and an event that
    was delivered twice counts once. Null texts and roles are empty; a message
    has the role that its first event names. Each message is folded by itself,
    so the events of a long conversation spread over tasks.
    """
    known = events.where(F.col("kind").isin(*ADDS, *REPLACES))
    event = F.struct("sequence", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    told = known.groupBy(known[id_col].alias("conversation"), "message").agg(F.sort_array(F.collect_set(event)).alias("told"))
    replaced = F.array_max(F.transform("told", lambda e, k: F.when(e["kind"].isin(*REPLACES), k)))
    last = F.slice("told", F.coalesce(replaced, F.lit(0)) + 1, F.size("told"))
    return told.select(
        "conversation", F.get("told", F.lit(0))["sequence"].alias("first"), F.get("told", F.lit(0))["role"].alias("role"),
        F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"),
    )


def format_conversations(events: DataFrame, id_col: str = "conv_id", learned_role: str = "assistant") -> DataFrame:
    """One row ``(id_col, pieces)`` per conversation of a log of events (see ``final_messages``).

    ``pieces`` are the parts of the formatted conversation in order, each with
    its ``text`` and ``learned``: whether it counts in the training loss, as the
    texts of ``learned_role`` do. ``formatted`` joins them. Messages follow in
    the order of their first events, those that tie by role and text. Events
    with a null id form a conversation of their own; a log without events gives
    no rows. A conversation is one value, so it must fit into a task's memory.
    """
    turns = final_messages(events, id_col).select("conversation", F.struct("first", "role", "text", escape("role").alias("mark"), escape("text").alias("written")).alias("turn"))
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    rendered = F.transform(
        F.sort_array(F.collect_list("turn")),
        lambda t: F.array(
            piece(F.concat(F.lit(START), t["mark"], F.lit(BODY)), F.lit(False)),
            piece(t["written"], t["role"] == learned_role),
            piece(F.lit(END), F.lit(False)),
        ),
    )
    return turns.groupBy("conversation").agg(F.flatten(rendered).alias("pieces")).select(F.col("conversation").alias(id_col), "pieces")


def formatted(pieces: str = "pieces") -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.col(pieces)["text"], "")


def learned_text(pieces: str = "pieces") -> Column:
    """All text that counts in the training loss, as its authors wrote it."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: unescape(p["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    parts = F.transform(F.array_remove(F.split(text, re.escape(END)), ""), lambda turn: F.split(turn, re.escape(BODY), 2))
    return F.transform(parts, lambda p: F.struct(unescape(F.substr(p[0], F.lit(len(START) + 1))).alias("role"), unescape(p[1]).alias("text")))
