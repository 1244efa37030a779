"""Conversations as training text, with a loss mask and attachments.

A message holds typed content parts: text, image, audio or document.  A
visitor walks the parts in order; text is kept and every other part becomes a
placeholder, whose reference and token count are recorded.  Each message is
written as ``<|turn|>role<|text|>content<|end|>``.

Control strings inside a text (the template's own and those of common chat
templates) get a backslash after their first character; one that already has
backslashes gets one more, so reading the text back restores it exactly.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Tokens that one unit of an attachment takes: a tile, a second, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}

PART_TYPE = "struct<kind:string,text:string,reference:string,units:int>"
FORMAT_TYPE = ("formatted string, loss_spans array<int>, "
               "attachments array<struct<kind:string,reference:string,place:int,tokens:int>>")

_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
_MESSAGE = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class PartVisitor:
    """Flattens the parts of one message, starting at ``place`` in the output."""

    def __init__(self, place: int):
        self.place, self.pieces, self.pending, self.attachments = place, [], [], []

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        if kind == "text":
            self.pending.append(part["text"] or "")
        elif kind in UNIT_TOKENS:
            self.visit_attachment(kind, part)
        else:
            raise ValueError(f"unknown content part: {kind}")

    def visit_attachment(self, kind: str, part: dict) -> None:
        self.flush()
        self.attachments.append({"kind": kind, "reference": part["reference"], "place": self.place,
                                 "tokens": UNIT_TOKENS[kind] * int(part["units"] or 1)})
        self._add(f"<|{kind}|>")

    def flush(self) -> None:
        """Neighbouring texts are escaped as one: a control string may span them."""
        self._add(escape("".join(self.pending)))
        self.pending = []

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.place += len(piece)


def format_messages(messages: list[dict]) -> tuple[str, list[int], list[dict]]:
    """The formatted conversation, the spans of assistant content (start, end,
    start, end, ...) and the attachments."""
    pieces, place, loss, attachments = [], 0, [], []
    for message in messages:
        role = message["role"] or ""
        opening = TURN + escape(role) + TEXT
        visitor = PartVisitor(place + len(opening))
        for part in message["parts"] if message["parts"] is not None else []:
            visitor.visit(part)
        visitor.flush()
        if role == "assistant":
            loss += [place + len(opening), visitor.place]
        attachments += visitor.attachments
        pieces += [opening, *visitor.pieces, END]
        place = visitor.place + len(END)
    return "".join(pieces), loss, attachments


def read_messages(formatted: str) -> list[tuple[str, str]]:
    """Role and content of every message, as they were before formatting."""
    return [(unescape(role), unescape(text)) for role, text in _MESSAGE.findall(formatted)]


def text_part(text: str | Column) -> Column:
    """A column of texts as one text part per message."""
    return F.array(F.struct(F.lit("text").alias("kind"), (F.col(text) if isinstance(text, str) else text).alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("units")))


def format_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_spans`` (code
    point ranges that count towards the loss: assistant content) and
    ``attachments``.

    Messages are ordered by turn; those that share a turn by role and content,
    and repeated rows stay.  A null role or text is empty.  Messages without a
    conversation id form one conversation.  An unknown kind of part is an error.
    """
    @F.pandas_udf(FORMAT_TYPE)
    def write(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_messages(list(c)) for c in conversations], columns=["formatted", "loss_spans", "attachments"])

    message = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(parts).cast(f"array<{PART_TYPE}>").alias("parts"))
    grouped = messages.groupBy(F.col(conversation).alias("id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return grouped.select(F.col("id").alias(conversation), write("messages").alias("out")).select(conversation, "out.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with a struct ``content`` read from the text alone:
    ``turns`` (role, text) and ``loss_text``, everything under the loss mask."""
    @F.pandas_udf("turns array<struct<role:string,text:string>>, loss_text string")
    def read(rows: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([([{"role": r, "text": t} for r, t in read_messages(text)],
                              "".join(unescape(text[a:b]) for a, b in zip(loss[::2], loss[1::2])))
                             for text, loss in zip(rows, spans)], columns=["turns", "loss_text"])

    return formatted.withColumn("content", read("formatted", "loss_spans"))
