"""Chats as training text, with the loss mask found by rendering.

The template is a black box: a function from (role, text) turns to one string. It renders the first
turn, the first two, and so on. Where a rendering starts with the one before it, the rest is the new
turn. Two more renderings, which differ only in a letter given as that turn's text, show where the
text lies between the turn's marks. A template that changes what it said earlier, or that does not
show a text exactly once, is detected; such a chat is marked and has no spans.

Nulls: a null text or role is an empty one, and a null ``conv_id`` is a chat of its own. Turns are
ordered by number (null first), role and text, and repeated rows are turns of their own. An empty
table gives no rows. A chat is one string in one task; rendering it takes time by the square of its turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Span = tuple[int, int]  # first character, and the one after the last

CONTROLS = r"INST\]|/INST\]|/s>"  # what follows the bracket in [INST], [/INST] and </s>
PLAIN = re.compile(rf"([<\[])(\\*(?:{CONTROLS}))")
ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{CONTROLS}))")
TURN = re.compile(r"\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash more inside each control string, so that none is left."""
    return PLAIN.sub(r"\1\\\2", text) if "INST]" in text or "/s>" in text else text


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def _marked(role: str, text: str) -> str:
    return f"[INST] {escape(role)} [/INST]{escape(text)}</s>"


_short_marked = lru_cache(maxsize=4096)(_marked)  # a chat's turns are rendered again with every later one


def instruct(turns: Sequence[Turn]) -> str:
    """The template of this library: ``[INST] role [/INST]text</s>`` for every turn."""
    return "".join([_short_marked(role, text) if len(role) + len(text) < 2000 else _marked(role, text) for role, text in turns])


def read(formatted: str) -> list[Turn]:
    """The turns that :func:`instruct` rendered."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def locate(render: Callable[[Sequence[Turn]], str], turns: Sequence[Turn], roles: Collection[str]) -> tuple[str, list[Span], list[Span]] | None:
    """The rendered chat, the span of each turn and that of each text of ``roles``; None if the template does not let them be found."""
    before, whole, texts = "", [], []
    for k, (role, _) in enumerate(turns):
        now = render(turns[: k + 1])
        if not now.startswith(before):
            return None
        whole.append((len(before), len(now)))
        if role in roles:
            span = _text_span(render, turns[: k + 1], before, now)
            if not span:
                return None
            texts.append(span)
        before = now
    return before, whole, texts


def _text_span(render: Callable[[Sequence[Turn]], str], turns: Sequence[Turn], before: str, now: str) -> Span | None:
    """Where ``now`` holds the last turn's text: two other texts of one letter show the marks around it."""
    first, second = (render([*turns[:-1], (turns[-1][0], letter)]) for letter in "AB")
    if not first.startswith(before) or len(first) != len(second):
        return None
    differ = [i for i in range(len(before), len(first)) if first[i] != second[i]]
    if len(differ) != 1:
        return None
    low, closing = differ[0], first[differ[0] + 1 :]
    high = len(now) - len(closing)
    return (low, high) if low <= high and now[len(before) : low] == first[len(before) : low] and now[high:] == closing else None


SPANS = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))


def format_chats(
    conversations: DataFrame, render: Callable[[Sequence[Turn]], str] = instruct, learnt_roles: Collection[str] = ("assistant",)
) -> DataFrame:
    """One row per conv_id of (conv_id, turn, role, text) rows.

    ``formatted`` is the rendered chat, ``turns`` holds the span of each turn, and ``loss`` that of each
    text whose role is in ``learnt_roles``, in characters. ``traced`` is false, and both are null, where
    the template does not let them be found.
    """

    @F.arrow_udf("formatted string, turns array<struct<low: int, high: int>>, loss array<struct<low: int, high: int>>, traced boolean")
    def rendered(chats: pa.Array) -> pa.Array:
        formatted, spans, loss = [], [], []
        for chat in chats:
            turns = [(t["role"] or "", t["text"] or "") for t in chat.as_py()]
            found = locate(render, turns, learnt_roles)
            formatted.append(found[0] if found else render(turns))
            spans.append([{"low": a, "high": b} for a, b in found[1]] if found else None)
            loss.append([{"low": a, "high": b} for a, b in found[2]] if found else None)
        return pa.StructArray.from_arrays(
            [pa.array(formatted, pa.string()), pa.array(spans, SPANS), pa.array(loss, SPANS), pa.array([s is not None for s in spans], pa.bool_())],
            ["formatted", "turns", "loss", "traced"])

    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("chat"))
    return chats.select("conv_id", rendered("chat").alias("chat")).select("conv_id", "chat.*")


def read_back(chats: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what :func:`format_chats` wrote with :func:`instruct`, taken from the formatted text alone.

    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256`` the texts under the loss mask.
    """

    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def digests(formatted: pa.Array, loss: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(formatted.to_pylist(), loss.to_pylist()):
            turns = read(text)
            learnt = "".join(unescape(text[s["low"] : s["high"]]) for s in spans or ())
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), sha256(said.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest()))
        counted, said, size, learnt = zip(*rows) if rows else ((),) * 4
        return pa.StructArray.from_arrays(
            [pa.array(counted, pa.int64()), pa.array(said, pa.string()), pa.array(size, pa.int64()), pa.array(learnt, pa.string())],
            ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    found = chats.select("conv_id", digests("formatted", "loss").alias("found"), F.length("formatted").cast("long").alias("formatted_chars"))
    return found.select("conv_id", "found.*", "formatted_chars")
