"""Chat formatting with any template, and the loss mask found by rendering turn after turn.

A template is a function from a list of (role, text) turns to one string. Nothing else is known about
it: the span of a turn is what the output gains when the turn is added. A template that changes what it
wrote for earlier turns has no such spans; its conversations are marked instead of masked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

_CONTROL = re.compile(r"\\|<(?=/?s>)|\[(?=/?INST\])")
_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b"}
_ESCAPED = re.compile(r"\\([\\lb])")
_PLAIN = {"\\": "\\", "l": "<", "b": "["}
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Text without any control string of ``marked_turns``; ``unescape`` gives the text back."""
    return _CONTROL.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def marked_turns(turns: Turns) -> str:
    """Template with the role between ``[INST]`` and ``[/INST]``, then the text, closed by ``</s>``."""
    return "<s>" + "".join(f"[INST]{escape(role)}[/INST]{escape(text)}</s>" for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns that ``marked_turns`` has formatted."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Rendered(NamedTuple):
    """Formatted conversation and, for each turn, the span of its text in it; no spans if history changes."""

    text: str
    spans: list[tuple[int, int]]
    rewrites_history: bool


def render(turns: Turns, template: Template) -> Rendered:
    """Format ``turns`` and find each text by comparing the outputs for growing prefixes.

    Where the text begins and ends inside a turn's span is found with a one-character probe in its place.
    """
    before, spans = template([]), []
    for k, (role, _) in enumerate(turns):
        now, probe = template(turns[: k + 1]), template([*turns[:k], (role, "\0")])
        if not now.startswith(before) or not probe.startswith(before):
            return Rendered(template(turns), [], True)
        at = probe.find("\0", len(before))
        if at < 0:
            return Rendered(template(turns), [], True)
        spans.append((at, len(now) - (len(probe) - at - 1)))
        before = now
    return Rendered(before, spans, False)


def format_chats(conversations: DataFrame, template: Template = marked_turns, learn: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, formatted, loss_spans and rewrites_history.

    ``conversations`` has conv_id, turn, role and text, one row for each turn. Turns go by number, then
    role and text; repeated rows are repeated turns. NULL roles and texts are empty, rows without
    conv_id form one conversation of their own. ``loss_spans`` holds start and end (in code points) of
    every text whose role is ``learn``.
    """
    chats = conversations.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            )
        ).alias("turns")
    )

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
                pairs = [(t["role"], t["text"]) for t in turns]
                done = render(pairs, template)
                spans = [{"start": a, "end": b} for (a, b), (role, _) in zip(done.spans, pairs, strict=False) if role == learn]
                out.append((conv_id, done.text, spans, done.rewrites_history))
            yield pd.DataFrame(out, columns=["conv_id", "formatted", "loss_spans", "rewrites_history"]).astype({"conv_id": "Int64"})

    schema = "conv_id long, formatted string, loss_spans array<struct<start:int,end:int>>, rewrites_history boolean"
    return chats.mapInPandas(formatted, schema)
