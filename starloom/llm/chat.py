"""Chat formatting: conversations as marked-up training text with a loss mask.

A message is a list of typed content parts. A visitor flattens them in order: neighbouring
texts are joined and escaped so that nothing in them reads as markup, attachments become numbered
placeholders with the tokens they expand to. Messages are rendered one by one and
strung together per conversation while streaming, so a conversation of any length
never has to fit in memory.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARACTERS = 1_000_000  # formatted text in one row; longer conversations continue in the next
IMAGE_PATCH = 28  # pixels, squared, for each image token
AUDIO_TOKENS = 25  # a second
PAGE_TOKENS = 600  # a document page

_READ = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
# Control strings of this and other chat templates; a backslash behind the first sign disarms them.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_PLACEHOLDER = re.compile(r"(<\|(?:image|audio|document):\d+\|>)")

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
_ATTACHMENT = pa.struct([("placeholder", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CHUNK = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("whole", pa.bool_()), ("formatted", pa.string()),
                    ("loss", pa.list_(_SPAN)), ("attachments", pa.list_(_ATTACHMENT))])
_CHUNK_DDL = ("conv_id long, chunk long, whole boolean, formatted string, loss array<struct<start: long, end: long>>, "
              "attachments array<struct<placeholder: string, ref: string, tokens: long>>")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


class PartVisitor:
    """Flattens content parts; one visitor numbers the attachments of a conversation."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self.attachments: list[dict] = []

    def visit(self, part: dict[str, Any]) -> str:
        handler = getattr(self, f"visit_{part['type']}", None)
        if handler is None:
            raise ValueError(f"unknown content part {part['type']!r}")
        return handler(part)

    def visit_text(self, part: dict[str, Any]) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict[str, Any]) -> str:
        sides = (part.get("width") or IMAGE_PATCH, part.get("height") or IMAGE_PATCH)
        return self._attach(part, math.prod(-(-side // IMAGE_PATCH) for side in sides))

    def visit_audio(self, part: dict[str, Any]) -> str:
        return self._attach(part, math.ceil((part.get("seconds") or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict[str, Any]) -> str:
        return self._attach(part, (part.get("pages") or 1) * PAGE_TOKENS)

    def _attach(self, part: dict[str, Any], tokens: int) -> str:
        kind = part["type"]
        self.numbers[kind] = self.numbers.get(kind, 0) + 1
        placeholder = f"<|{kind}:{self.numbers[kind]}|>"
        self.attachments.append({"placeholder": placeholder, "ref": part.get("ref"), "tokens": tokens})
        return placeholder


def joined_texts(parts: Iterable[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    """The parts, with texts next to each other as one: control strings can lie across their ends."""
    for is_text, group in groupby(parts, lambda part: part["type"] == "text"):
        if is_text:
            yield {"type": "text", "text": "".join(part["text"] or "" for part in group)}
        else:
            yield from group


def render(role: str | None, parts: list[dict], visitor: PartVisitor) -> tuple[str, int, int]:
    """A message's markup, and where its content starts and ends in it."""
    body = "".join(map(visitor.visit, joined_texts(parts)))
    before = f"<|turn|>{escape(role or '')}<|text|>"
    return f"{before}{body}<|end|>", len(before), len(before) + len(body)


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Conversations as chunks of formatted text, in order, with loss spans and attachments.

    Messages have ``conv_id``, ``turn``, ``role`` and either ``text`` or ``parts`` (an
    array of ``PART``). They are ordered by turn, NULL first, then by role and text, so
    ties and repeated rows always come out alike. NULL roles and texts are empty.
    ``loss`` covers the content of ``trained_role`` messages; a message is never split
    between chunks. ``whole`` marks a conversation's only chunk.
    """
    parts = F.col("parts").cast(f"array<{PART}>") if "parts" in messages.columns else F.lit(None).cast(f"array<{PART}>")
    text = F.col("text").cast("string") if "text" in messages.columns else F.lit(None).cast("string")
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           F.col("role").cast("string").alias("role"), text.alias("text"), parts.alias("parts"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, chunk, visitor, texts, size, loss = None, 0, PartVisitor(), [], 0, []

        def flush(last: bool = True) -> dict:
            nonlocal texts, size, loss
            out = {"conv_id": current[0], "chunk": chunk, "whole": last and chunk == 0, "formatted": "".join(texts),
                   "loss": loss, "attachments": visitor.attachments}
            texts, size, loss, visitor.attachments = [], 0, [], []
            return out

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current != (row["conv_id"],):
                    if texts:
                        done.append(flush())
                    current, chunk, visitor = (row["conv_id"],), 0, PartVisitor()
                elif size >= CHUNK_CHARACTERS:
                    done.append(flush(last=False))
                    chunk += 1
                content = row["parts"] if row["parts"] is not None else [{"type": "text", "text": row["text"]}]
                piece, start, end = render(row["role"], content, visitor)
                if row["role"] == trained_role:
                    loss.append({"start": size + start, "end": size + end})
                texts.append(piece)
                size += len(piece)
            yield pa.RecordBatch.from_pylist(done, schema=_CHUNK)
        if texts:
            yield pa.RecordBatch.from_pylist([flush()], schema=_CHUNK)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(assemble, _CHUNK_DDL))


def read_messages(formatted: str) -> list[tuple[str, str]]:
    """(role, content) of every message in a chunk; placeholders stay in the content."""
    return [(unescape(role), unescape(body)) for role, body in _READ.findall(formatted)]


def read_parts(formatted: str) -> list[tuple[str, list[tuple[str, str]]]]:
    """The role of every message in a chunk and its parts: ``("text", ...)`` or ``("attachment", placeholder)``.

    A text that looks like a placeholder stays text.
    """
    messages = []
    for role, body in _READ.findall(formatted):
        pieces = _PLACEHOLDER.split(body)  # texts and placeholders by turns
        parts = [("attachment", piece) if i % 2 else ("text", unescape(piece)) for i, piece in enumerate(pieces)]
        messages.append((unescape(role), [part for part in parts if part[1]]))
    return messages


def summarize_conversations(chunks: DataFrame) -> DataFrame:
    """Read formatted conversations back: counts and digests of their turns and of the text under the loss mask.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the mask. Only
    conversations of several chunks are shuffled.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, loss, counts = None, None, None, [0, 0, 0]

        def result() -> dict:
            return {"conv_id": current[0], "n_turns": counts[0], "turns_sha256": turns.hexdigest(),
                    "loss_chars": counts[1], "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2]}

        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current != (row["conv_id"],):
                    if current:
                        done.append(result())
                    current, turns, loss, counts = (row["conv_id"],), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, body in read_messages(row["formatted"]):
                    turns.update(f"{role}\n{body}\n".encode())
                    counts[0] += 1
                for span in row["loss"]:
                    learned = unescape(row["formatted"][span["start"]:span["end"]])
                    loss.update(learned.encode())
                    counts[1] += len(learned)
                counts[2] += len(row["formatted"])
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if current:
            yield pa.RecordBatch.from_pylist([result()], schema=schema)

    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    read_back = ("conv_id", "chunk", "formatted", "loss")
    whole, parts = (chunks.where(part).select(*read_back) for part in ("whole", "NOT whole"))
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    return whole.mapInArrow(read, columns).union(parts.mapInArrow(read, columns))
