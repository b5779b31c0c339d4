"""Formatting conversations with a template that is only ever called, never inspected.

Rendering one turn more at a time shows where each turn lies in the output.  Rendering the turn once more with a
placeholder shows where its text lies.  A template that changes what it wrote for earlier turns is reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import with_workers

#: Turns as (role, text).
Turns = list[tuple[str, str]]

_TURN = re.compile(r"<turn>((?:\\(?:\\|</?turn>|</role>)|(?!</role>)[^\\])*)</role>((?:\\(?:\\|</?turn>|</role>)|(?!</turn>)[^\\])*)</turn>\n")
_ESCAPED = re.compile(r"\\(\\|</?turn>|</role>)")
_SPAN_TYPE = "array<struct<turn:int,role:string,start:int,end:int,text_start:int,text_end:int>>"


@lru_cache(maxsize=4096)
def escape(text: str) -> str:
    """The text with a backslash before each backslash and control string."""
    return re.sub(r"\\|</?turn>|</role>", lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def marked_turns(turns: Turns) -> str:
    """The default template: ``<turn>role</role>text</turn>`` and a line break for each turn."""
    return "".join(f"<turn>{escape(role)}</role>{escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns that ``marked_turns`` has written."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def turn_spans(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The formatted conversation, and for each turn the start and end of its part and of its text in it.

    No spans (None) if the template rewrites earlier turns.
    """
    before, spans = template([]), []
    for count in range(1, len(turns) + 1):
        after = template(turns[:count])
        if not after.startswith(before):
            return template(turns), None
        placeholder = next(mark for mark in map(chr, range(0xE000, 0xF8FF)) if mark not in after)
        probed = template([*turns[: count - 1], (turns[count - 1][0], placeholder)])
        at = probed.find(placeholder, len(before))
        spans.append((len(before), len(after), at, len(after) - (len(probed) - at - 1)))
        before = after
    return before, spans


def format_chats(conversations: DataFrame, template: Callable[[Turns], str] = marked_turns) -> DataFrame:
    """Each conversation as one text: ``conv_id``, ``formatted``, ``spans``, ``rewrites``.

    ``conversations`` has ``conv_id``, ``turn``, ``role``, ``text``; rows go by turn, ties by role and text, and
    repeated rows stay.  Nulls count as empty text.  ``spans`` says for each turn where its part and its text
    lie, in code points; it is null, and ``rewrites`` true, if the template changes earlier turns.  Rows
    without an id form one conversation.  Other columns are ignored.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turns = with_workers(conversations).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns")
    )

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                said = [(t["role"], t["text"]) for t in turns.as_py()]
                text, spans = turn_spans(said, template)
                named = spans and [
                    dict(zip(("turn", "role", "start", "end", "text_start", "text_end"), (n, said[n][0], *span)))
                    for n, span in enumerate(spans)
                ]
                rows.append({"conv_id": conv_id, "formatted": text, "spans": named, "rewrites": spans is None})
            span = pa.struct([(n, pa.string() if n == "role" else pa.int32()) for n in ("turn", "role", "start", "end", "text_start", "text_end")])
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("conv_id", pa.int64()), ("formatted", pa.string()), ("spans", pa.list_(span)), ("rewrites", pa.bool_())]
            ))

    return turns.mapInArrow(formatted, f"conv_id long, formatted string, spans {_SPAN_TYPE}, rewrites boolean")


def chat_digests(chats: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """What can be read back from ``format_chats``'s output in the default template, as counts and digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break for each turn),
    ``loss_chars`` and ``loss_sha256`` (texts of ``learned_role``, cut out by their spans) and ``formatted_chars``.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                loss = "".join(
                    unescape(row["formatted"][s["text_start"] : s["text_end"]]) for s in row["spans"] if s["role"] == learned_role
                )
                rows.append((
                    row["conv_id"], len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)),
                    len(loss), sha(loss), len(row["formatted"]),
                ))
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return with_workers(chats).mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
