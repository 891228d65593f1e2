r"""Conversations as training text with marked turns, a loss mask and attachments.

A turn has typed content parts: text, image, audio or document.  A visitor
flattens them in order.  Text is escaped; every other part becomes a
placeholder, and its reference and the number of tokens it will expand to are
recorded.  A turn is written as

    <s>role\ncontent</s>

Inside texts, a backslash goes after the first character of anything that could
be read as a control string, which reading takes out again.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"([<\[])(\\*/?(?:s>|INST\]|IMAGE\]|AUDIO\]|DOCUMENT\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]|IMAGE\]|AUDIO\]|DOCUMENT\]))")
LEARNED_ROLE = "assistant"

PARTS = ("array<struct<kind: string, text: string, ref: string, width: int, height: int, "
         "seconds: double, pages: int>>")
ATTACHMENTS = "array<struct<position: int, kind: string, ref: string, tokens: long>>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class PartVisitor:
    """Collects the text and the attachments of one turn's parts."""

    def __init__(self, patch: int = 14, audio_rate: float = 12.5, page_tokens: int = 512):
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens
        self.texts: list[str] = []
        self._open: list[str] = []  # neighbouring text parts, which are escaped as one text
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        """An unknown kind is an error; a missing text is empty, a missing size counts as nothing."""
        getattr(self, f"visit_{part['kind']}")(part)

    def visit_text(self, part: dict) -> None:
        self._open.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.page_tokens)

    def content(self) -> str:
        """All parts so far as one text."""
        self.texts.append(escape("".join(self._open)))
        self._open.clear()
        return "".join(self.texts)

    def _attach(self, part: dict, tokens: int) -> None:
        self.content()
        place = sum(map(len, self.texts))
        self.texts.append(f"[{part['kind'].upper()}]")
        self.attachments.append({"position": place, "kind": part["kind"], "ref": part["ref"], "tokens": tokens})


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_length, attachments) for rows (conv_id, turn, role, parts).

    The loss mask covers the content of assistant turns, in characters of
    `formatted`.  Attachment positions count from the start of the content.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, starts, lengths, attached = [], [], [], []
            for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist()):
                visitor = PartVisitor()
                for part in parts or []:
                    visitor.visit(part)
                head = "<s>" + escape((role or "").replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
                content = visitor.content()
                formatted.append(f"{head}{content}</s>")
                starts.append(len(head))
                lengths.append(len(content) if role == LEARNED_ROLE else 0)
                attached.append(visitor.attachments)
            kind = pa.list_(pa.struct({"position": pa.int32(), "kind": pa.string(), "ref": pa.string(), "tokens": pa.int64()}))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array(formatted, pa.string()), pa.array(starts, pa.int32()),
                 pa.array(lengths, pa.int32()), pa.array(attached, kind)],
                ["conv_id", "turn", "formatted", "loss_start", "loss_length", "attachments"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", F.col("parts").cast(PARTS))
    return rows.mapInArrow(write, "conv_id long, turn long, formatted string, loss_start int, loss_length int, "
                                  f"attachments {ATTACHMENTS}")


def text_turns(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as turns with one text part each."""
    part = F.struct(F.lit("text").alias("kind"), "text", F.lit(None).cast("string").alias("ref"),
                    *[F.lit(None).cast(kind).alias(name) for name, kind in
                      (("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))])
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn; placeholders stay in the content."""
    head, _, content = formatted.removeprefix("<s>").removesuffix("</s>").partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
    return role, unescape(content)


class _Digest:
    """What reading back a conversation, turn by turn, adds up to."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, length: int) -> None:
        role, content = read_turn(formatted)
        self.all.update(f"{role}\n{content}\n".encode())
        learned = unescape(formatted[start:start + length])
        self.loss.update(learned.encode())
        self.turns, self.loss_chars, self.chars = self.turns + 1, self.loss_chars + len(learned), self.chars + len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn counts, lengths and digests of each conversation, read back from its formatted turns.

    Turns stream through in order, so a conversation of any length needs little
    memory.  Repeated turn numbers go by their text; a null conv_id is one conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch[k].to_pylist() for k in ("conv_id", "formatted", "loss_start", "loss_length"))):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Digest(conv_id)
                now.add(*turn)
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], kind) for k, kind in enumerate(kinds)], names)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(now.row(), kinds)], names)

    ordered = (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_length").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", F.col("formatted").desc()))
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
