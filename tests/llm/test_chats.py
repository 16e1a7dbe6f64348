"""Formatted conversations against a plain fold of their events. All chat turns here are made up for the tests."""

import random

from pyspark.sql import functions as F

from tablekit.llm.chat_format import CONTROLS, END, START, escape, format_conversations, formatted, learned_text, read_turns, unescape

EVENTS = "conv_id long, message long, sequence long, kind string, role string, text string, pieces string, told int"


def plain_turns(events: list[tuple]) -> dict:
    """Final (role, text) of the messages of each conversation, folded one event at a time."""
    found = {}
    for conv, message, sequence, kind, role, text, *_ in sorted(set(events), key=lambda e: (e[2], e[3], e[4] or "", e[5] or "")):
        if kind not in ("delta", "edit", "regenerate"):
            continue
        turn = found.setdefault(conv, {}).setdefault(message, [role or "", ""])
        turn[1] = (turn[1] if kind == "delta" else "") + (text or "")
    return {conv: [tuple(t) for t in messages.values()] for conv, messages in found.items()}


def test_escaped_text_reads_back_and_holds_no_control_string(spark):
    rng = random.Random(3)
    parts = [*CONTROLS, "\\", "<", "[", "é", "\n", "<\\", "|start|>", "INST]", "$1"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)] + [c[0] + "\\" * 3 + c[1:] for c in CONTROLS] + ["<s>" * 20000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape("t").alias("e")).select("t", "e", unescape("e").alias("u")).collect()
    assert all(r.t == r.u and not any(c in r.e for c in CONTROLS) for r in rows)


def test_events_fold_into_turns(spark):
    rng = random.Random(4)
    events = []
    for conv in (1, 2, 3, None):
        for sequence in range(40 if conv != 3 else 2000):
            message = sequence // 7
            kind = rng.choice(["delta", "delta", "delta", "edit", "regenerate", "liked"])
            role = None if message == 2 else ("user", "assistant")[message % 2]
            events.append((conv, message, sequence, kind, role, rng.choice([None, "", "a b", "</s>", START, "é\n", END + "x"]), "clash", 1))
    events += rng.sample(events, 30)
    events += [(4, 0, 0, "delta", "assistant", "y" * 300_000, "", 0), (4, 1, 0, "delta", "user", "tie", "", 0)]
    log = spark.createDataFrame(events, EVENTS)
    rows = format_conversations(log).select("conv_id", formatted().alias("whole"), learned_text().alias("learned")).select("*", read_turns(F.col("whole")).alias("turns")).collect()
    expected = plain_turns(events)
    assert len(rows) == len(expected)
    for r in rows:
        assert [tuple(t) for t in r.turns] == expected[r.conv_id]
        assert r.learned == "".join(text for role, text in expected[r.conv_id] if role == "assistant")
        assert r.whole.count(START) == r.whole.count(END) == len(r.turns)


def test_no_events_no_conversations_and_no_python(spark):
    log = spark.createDataFrame([], EVENTS)
    found = format_conversations(log)
    assert found.count() == 0 and found.columns == ["conv_id", "pieces"]
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
