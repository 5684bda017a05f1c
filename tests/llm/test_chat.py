"""Formatted chats against their turns: exact round trips, and templates that hide or rewrite what was said."""

from __future__ import annotations

import random
from hashlib import sha256

from roster_analytics.llm import chat

CONVERSATIONS = "conv_id long, turn long, role string, text string, formatted string"


def odd_text(rng: random.Random) -> str:
    """Made-up text that is full of control strings, whole, in part and escaped before."""
    parts = ["[INST]", "[/INST]", "</s>", "[\\INST]", "<\\\\/s>", "<", "[", "\\", "/s>", " ", "\n", "A", "é", "😀", " [/INST]"]
    return "".join(rng.choices(parts, k=rng.randint(0, 12)))


def test_any_text_comes_back():
    rng = random.Random(1)
    for _ in range(3000):
        turns = [(odd_text(rng), odd_text(rng)) for _ in range(rng.randint(0, 4))]
        formatted, whole, texts = chat.locate(chat.instruct, turns, {role for role, _ in turns})
        assert chat.read(formatted) == turns
        assert [chat.unescape(formatted[a:b]) for a, b in texts] == [text for _, text in turns]
        assert "".join(formatted[a:b] for a, b in whole) == formatted


def test_templates_that_cannot_be_traced():
    turns = [("user", "first"), ("assistant", "second"), ("user", "third")]
    plain = lambda said: "".join(f"{role}: {text}\n" for role, text in said)
    assert chat.locate(plain, turns, {"user", "assistant"})[2] == [(6, 11), (23, 29), (36, 41)]
    assert chat.locate(plain, turns, {"assistant"})[2] == [(23, 29)]
    shortened = lambda said: "".join(f"{role}: {text if k == len(said) - 1 else '...'}\n" for k, (role, text) in enumerate(said))
    counted = lambda said: f"{len(said)} turns\n{plain(said)}"
    silent = lambda said: "".join(f"{role}\n" for role, _ in said)
    doubled = lambda said: "".join(f"{role}: {text} {text}\n" for role, text in said)
    for template in (shortened, counted, silent, doubled):
        assert chat.locate(template, turns, {"user", "assistant"}) is None
    trimmed = lambda said: "".join(f"<{text.strip()}>" for _, text in said)
    assert chat.locate(trimmed, [("user", "  a  "), ("user", " ")], {"user"}) == ("<a><>", [(0, 3), (3, 5)], [(1, 2), (4, 4)])


def test_chats_match_their_rows(spark):
    rng = random.Random(2)
    rows = [(k % 9 or None, rng.choice([None, 0, 1, 2]), rng.choice(["user", "assistant", "system", None]), rng.choice([None, odd_text(rng)]), "x") for k in range(200)]
    rows += [(50, k, "assistant" if k % 2 else "user", f"turn {k}", "x") for k in range(150)] + rows[:10]
    rng.shuffle(rows)
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_chats(spark.createDataFrame(rows, CONVERSATIONS))).collect()}
    by_number = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, (r[3] or "").encode())
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=by_number)
        learnt = "".join(r[3] or "" for r in own if r[2] == "assistant")
        row = found.pop(conv)
        assert row["n_turns"] == len(own) and row["loss_chars"] == len(learnt)
        assert row["turns_sha256"] == sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
        assert row["loss_sha256"] == sha256(learnt.encode()).hexdigest()
    assert not found


def test_rewritten_chats_are_marked(spark):
    rows = [(1, 0, "user", "a", ""), (1, 1, "assistant", "b", ""), (2, 0, "user", "a", "")]
    last_only = lambda turns: turns[-1][1]
    found = {r["conv_id"]: r for r in chat.format_chats(spark.createDataFrame(rows, CONVERSATIONS), last_only).collect()}
    assert found[1]["formatted"] == "b" and not found[1]["traced"] and found[1]["loss"] is None
    assert found[2]["traced"] and found[2]["loss"] == []
    assert chat.read_back(chat.format_chats(spark.createDataFrame([], CONVERSATIONS))).count() == 0
